"""A small document table with every kind of odd row, made up for the tests."""

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "text_key string, row string, label int, fingerprint string, line_nos string")
PROSE = ("the river runs past the old mill and the miller counts his sacks of grain before the first frost comes over "
         "the hills while his daughter writes long letters to a friend who left for the coast many years ago")
NOTE = "Read the terms of use before you copy anything from this page."


def _row(doc_id, text, source="a"):
    return doc_id, text, "en", source, None if text is None else len(text), "x", "y", 7, "z", None


@pytest.fixture(scope="session")
def rows():
    """Null and empty texts, null and repeated ids, copies, near copies, a very long text."""
    near = PROSE.replace("river", "stream")
    docs = [(1, PROSE), (2, PROSE), (3, near), (4, None), (5, ""), (6, "   \n\t"), (7, "word"), (None, PROSE), (None, None),
            (8, "x" * 5000), (9, "aé日 " * 3000), (10, "ab" * 400), (11, "other words here\n" + PROSE + "\n" + NOTE), (12, PROSE[:150]),
            (12, "a different text under the same id, long enough to be compared with others " * 2), (13, "twice"), (13, "twice"),
            (14, "Released under the MIT License. It is no Apache  License\tnor a GENERAL public-license.")]
    return [_row(i, t) for i, t in docs] + [_row(100 + i, f"line {i}\n{NOTE}\nend {i}", f"site{i % 12}") for i in range(24)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
