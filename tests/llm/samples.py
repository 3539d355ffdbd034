"""Synthetic test data: generated prose, low-quality text and character edge cases."""

import random

import pyarrow as pa

from tests.support.tables import rows_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "same text",
    "same text",
    "  two  spaces,   three\n\n and a tail  ",
    "x\n",
    " y",
    "I'll say it's 'S and they've",
    "naïve café Ünïcödé ẞ İ",
    "日本語のテキスト 𠮷 🙂👩\u200d👩\u200d👧 é",
    "no\u00a0break\u2003 em \u3000wide \u0085next\u2028 é \x1c x",
    "<s> </s> <unk> <0x41> <|endoftext|> ▁already▁▁marked",
    "nul\x00byte \ufffd \U0010ffff \ufeff",
    "1234567890 3.14159 -7",
    "x" * 5_000,
    " " * 100 + "indented",
    "a long text with many words. " * 80_000,
]


def documents(spark, texts, ids=None, **columns):
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data))


def collect_by_id(df, column_name, key="doc_id"):
    """Collect a column's values, sorted by ``key``."""
    return [row[column_name] for row in sorted(rows_of(df), key=lambda row: row[key])]


class TextGenerator:
    """Generate random text in a synthetic language built from the given syllables."""

    def __init__(self, seed=0, syllables="ba ne ti ro mu sa ke li"):
        self.random = random.Random(seed)
        self._words = [
            "".join(self.random.choices(syllables.split(), k=1 + i % 3))
            for i in range(300)
        ]

    def words(self, count):
        return self.random.choices(self._words, k=count)

    def sentence(self):
        return " ".join(self.words(self.random.randint(4, 12))).capitalize() + "."

    def text(self):
        lines = range(self.random.randint(2, 5))
        return "\n".join(
            " ".join(self.sentence() for _ in range(self.random.randint(1, 4)))
            for _ in lines
        )

    def junk(self):
        words = self.words(self.random.randint(30, 80))
        variants = [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} " * len(words),
        ]
        return self.random.choice(variants)

    def abuse(self):
        words = self.text().split(" ")
        for insult in self.random.sample(
            ["grubwit", "grubwits", "snarfle", "plonkard"], 2
        ):
            words.insert(self.random.randrange(len(words)), insult)
        return " ".join(words)
