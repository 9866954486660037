"""The typed staging layer and the marts, implemented as DataFrame transformations."""
