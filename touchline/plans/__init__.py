"""Jobs that change the warehouse: loads, builds, refreshes and exports."""
