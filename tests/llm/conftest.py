import pytest


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks so small that few documents already make several."""
    import panelcast.llm.exchange as exchange
    import panelcast.llm.jaccard_join as jaccard_join

    monkeypatch.setattr(exchange, "BLOCK_KEYS", 64)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 2)


@pytest.fixture
def docs(spark):
    """Documents made up for the tests: copies, near copies, shared passages and lines,
    nulls, blanks, a long text, a null source and a column named like an output."""
    import random

    random.seed(5)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and", "Été", "naïve"] * 30

    def prose(n):
        return " ".join(random.choice(words) for _ in range(n))

    passage, line, base = prose(30), "Shared LINE of twenty characters or more", prose(120)
    texts = [prose(80) + " " + passage + "\n" + line, prose(60) + "\n  " + line.lower() + "\t\n" + prose(5), base, base,
             base.replace(base.split()[60], "changed", 1), base.upper(), None, "", " \n\t ", "one", "two words",
             passage + " " + prose(50), prose(9000), line + "\n" + line + "\n" + prose(25),
             " ".join(["again and again we say the same old thing"] * 6), "\r\n".join([prose(10)] * 3)]
    rows = [(i * 7 - 3, t, None if i == 4 else f"s{i % 3}", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
