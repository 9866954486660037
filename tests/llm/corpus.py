"""Small test corpora. All texts here are synthetic, and many are deliberate edge cases."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from touchline.definitions import definition_sql, sql_files

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's  DON'T we'll   they'RE\n\n  indented \n trailing  ",
    "nbsp\xa0 \xa0em\u2003 \u2003wide \u3000\u3000x \x85y \u1680z \x1c\x1f end\u2028",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301a 가\u1100\u1161 ﬁ Å",
    "東京は日本の首都です。ภาษาไทย 👩\u200d👩\u200d👧 ½ ① ٣٤ 12345",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>  <|endoftext|><|endoftext|>",
    "nul\x00byte \ufeffmark \ufffd \U000323b0's \ua7ce1",
    "aaaaa aaaaaa ======= hahahahaha " + "a" * 1023 + " " + "b" * 1025,
    "=" * 5000 + " " * 3000 + "ab" * 4000,
    "the same row",
    "the same row",
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def write_documents(
    data_dir: Path, texts: Sequence[str | None], ids: Sequence | None = None, langs=None
) -> str:
    columns = [
        list(range(len(texts)) if ids is None else ids),
        texts,
        langs or [None] * len(texts),
        [None] * len(texts),
        [None if text is None else len(text) for text in texts],
    ]
    pq.write_table(pa.table(columns, schema=DOCUMENTS), data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_texts(data_root: Path, scale: str = "sf0.001") -> list[str]:
    return pq.read_table(data_root / scale / "documents.parquet")["text"].to_pylist()


def run_sql(name: str, data_dir: Path | str, table: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(definition_sql(name, sql_files())).to_arrow_table()
