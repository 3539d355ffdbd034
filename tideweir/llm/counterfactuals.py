"""Generate counterfactual sentences by substituting identity terms."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_replace,
    split,
)

# English identity terms. Terms in the same family are grammatically interchangeable.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "german",
        "french",
        "turkish",
    ),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def generate_counterfactuals(
    df: DataFrame,
    families: Sequence[Sequence[str]] = IDENTITY_TERMS,
    text: str = "text",
) -> DataFrame:
    """Return a lowercase (``sentence``, ``swapped``) pair for each identity term substitution in each sentence.

    Each term is replaced with every other term in its family and with the empty string. Without the deletion,
    a model could achieve parity by scoring every identity mention as toxic. Terms must be single words.
    """
    families = [[term.lower() for term in family] for family in families]
    swaps = {
        (term, other)
        for family in families
        for term in family
        for other in ("", *family)
        if other != term
    }
    if not all(term.isalnum() for term, _ in swaps):
        raise ValueError("identity terms must be single words")
    # Unlike a list, an Arrow table is sent to the JVM without starting another pool of Python workers.
    columns = [
        pa.array([swap[i] for swap in sorted(swaps)], pa.string()) for i in (0, 1)
    ]
    swaps_df = df.sparkSession.createDataFrame(pa.table(columns, ["term", "other"]))
    sentences = df.select(
        explode(split(lower(text), _SENTENCE_END_PATTERN)).alias("sentence")
    )
    words = sentences.withColumn(
        "term", explode(array_distinct(split("sentence", NON_WORD_PATTERN)))
    )
    whole_word_pattern = concat(
        lit(r"(?<![\p{L}\p{M}\p{N}])"), "term", lit(r"(?![\p{L}\p{M}\p{N}])")
    )
    swapped = regexp_replace("sentence", whole_word_pattern, col("other"))
    return words.join(broadcast(swaps_df), "term").select(
        "sentence", swapped.alias("swapped")
    )
