"""Small synthetic corpora for tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that operators use internally and that may collide with input columns.
COLLIDING_COLUMNS = "text_hash node block bucket row rows kept copies rate word digest _word _bits".split()

_SYLLABLES = "ka lo mi ne su ta ri vo pe du é ño".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_edge_case_documents() -> list[Document]:
    """Return normal documents plus nulls, blanks, long texts, and duplicate texts, rows and ids."""
    passage = generate_text(100, 300)
    return [
        *((doc_id, generate_text(doc_id, 20 + 30 * doc_id)) for doc_id in range(10)),
        (10, f"{generate_text(101, 50)} {passage} {generate_text(102, 40)}"),
        (11, f"{passage}\n{generate_text(103, 70)}"),
        (12, generate_text(9, 290)),
        (13, None),
        (14, ""),
        (15, " \t\r\n \x0b\x0c"),
        (16, "one"),
        (
            17,
            "It's  CAFÉ café ΟΔΟΣ İ 12.5%  \n\n x  y <|endoftext|> 😀\x00\x1c they'll!!",
        ),
        (18, generate_text(104, 40_000)),
        (19, "ab" * 3000),
        (20, "line one\nline one\n\n \n \nline one \nline two\nline one"),
        (21, "la " * 500),
        (22, generate_text(105, 80)),
        (22, generate_text(105, 80)),
        (23, generate_text(106, 60)),
        (23, generate_text(107, 60)),
        (None, generate_text(108, 90)),
        (None, generate_text(3, 110)),
        (None, None),
        (-5, "数据处理没有空格" * 40),
        (2**62, generate_text(5, 170).upper()),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with metadata and ``COLLIDING_COLUMNS``."""
    df = spark.createDataFrame(list(documents), "doc_id long, text string").coalesce(3)
    bucket = F.pmod("doc_id", F.lit(6))
    metadata_cols = {
        "lang": F.when(bucket < 3, "xx").when(bucket < 5, "yy"),
        "source": F.when(bucket > 0, F.concat(F.lit("site"), bucket % 2)),
        "n_chars": F.length("text").cast("long"),
    }
    return df.withColumns(
        metadata_cols | {name: F.lit("clash") for name in COLLIDING_COLUMNS}
    )


def create_ids_df(spark: SparkSession, ids: Iterable[int | None]) -> DataFrame:
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
