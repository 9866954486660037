"""Hand texts to numpy inside tasks, in portions whose size does not depend on the session's settings."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.ragged import Ragged, bounded_slices, lengths_to_offsets
from touchline.llm.tables import sanitize_text

# A portion takes some twenty times its size in working memory.
CHUNK_BYTES = 6 * 2**20


def chunk_slices(texts: pa.Array, budget: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole texts. A text above the budget is a portion by itself and is never cut."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), budget)


def map_texts(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    returns: str,
    budget: int = CHUNK_BYTES,
) -> Column:
    """A column of what `function` makes of each portion of texts. It is given no nulls, but empty texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in chunk_slices(texts, budget):
                yield function(texts[portion])

    return F.arrow_udf(apply, returns)(sanitize_text(text))


def dictionary_encode(items: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, Ragged]:
    """The distinct items, and the rows that `offsets` mark with each item replaced by its number among those.

    Most words of a portion are repeats, so costly work is done once for each distinct word.
    """
    encoded = items.dictionary_encode()
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """The runs between ASCII white space, as `distinct_items`."""
    runs = pc.ascii_split_whitespace(texts)
    words, codes = dictionary_encode(
        runs.flatten(), lengths_to_offsets(runs.value_lengths().to_numpy())
    )
    return words, codes.where((pc.binary_length(words).to_numpy() > 0)[codes.values])
