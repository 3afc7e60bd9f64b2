"""Synthetic text for testing the corpus operators."""

import random
from itertools import accumulate, product

import pyarrow.parquet as pq

from tests.support import get_sample_dir

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"
CLASHING_COLUMNS = """doc_key row label bucket bytes words size unit model rank kept tokens weight
    epoch document host path keys key part entry digest shard block score count a.b""".split()

_SYLLABLES = "ka lo mi ne su ra te vo di pu ñe zü".split()
_VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / (rank + 3) for rank in range(len(_VOCABULARY))))


def words(seed: object, num_words: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language frequencies."""
    return random.Random(str(seed)).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    tokens = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def read_sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))
