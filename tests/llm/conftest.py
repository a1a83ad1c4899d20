import pytest
from pyspark.sql import types as T

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bits string, text_hash string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table from ``{doc_id: text}`` or ``(doc_id, text)`` rows, with columns that operators might name too."""
    def make(rows):
        rows = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up texts: distinct words drawn by a fixed rule, and odd cases."""
    import random
    draw = random.Random(5)
    words = ["".join(draw.choice("aeioubdfgklmnprst") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    texts = {k: " ".join(draw.choice(words) for _ in range(draw.randint(30, 200))) for k in range(1, 41)}
    return texts
