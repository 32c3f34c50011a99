import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Small made-up documents: copies, near copies, shared passages, odd and missing texts."""
    words = [f"w{i * 7919 % 1000}" for i in range(400)]
    long = " ".join(words)
    rows = [
        (1, long), (2, long), (3, long.replace(" ", "\n", 5)), (4, " ".join(words[:200] + ["new"] + words[200:])),
        (5, " ".join(words[100:160])), (6, "Only A few"), (7, "only a few"), (8, ""), (9, None), (10, "   \n "),
        (11, "same same " * 60), (12, "é" * 300), (13, "x" + "é" * 300), (14, long.upper()), (None, long),
        (15, "two  blanks  <|endoftext|> and   more "),
    ]
    return spark.createDataFrame([(i, t, "clash", 0, "b") for i, t in rows],
                                 "doc_id long, text string, bucket string, node int, digest string")


@pytest.fixture(scope="session")
def none(texts):
    return texts.where("false")
