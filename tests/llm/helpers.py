"""Small made-up documents for the corpus operators."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, bucket int, words string"
TEXTS = [
    "The quick brown fox jumps over the lazy dog and then it goes home to sleep for the rest of the day.",
    "The  quick brown fox jumps over the lazy dog\nand then it goes home to sleep for the rest of the day.",
    None, "", " \n\t ", "one", "Ünïcode ß 😀 text's end, isn't it? 12 34 x", "a" * 5000, "word " * 3000, "x\ny\nx\n" * 50,
]


def documents(spark, texts=TEXTS, source="s"):
    """One row per text, with columns named like the operators' working columns."""
    rows = [(i, t, None, source if i % 3 else None, None, "mine", 7, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
