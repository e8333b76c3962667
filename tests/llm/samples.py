"""Rows that the tests make up, odd ones among them."""

import random

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "du", "res", "po", "vi", "en", "gra", "sul"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


#: Null, empty and blank texts, odd spaces, other scripts, a special token's name, a repeated text.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a  b ", " \n b\t\tc", "aaa aaaaaaa", "日本語 テスト 🙂🙂", "▁x▁ y", "don't we'll",
             "x <|endoftext|> y", "\0 a\0", "x \0y", "\0", " \0 \0", prose(1, 40), prose(1, 40), "é" * 3000, prose(2, 9000)]


def documents(spark, texts, **extra):
    """Documents with an extra column whose name operators use themselves."""
    rows = [(i, text, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")
