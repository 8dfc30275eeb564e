"""Repeated passages go, first occurrences stay."""

from tabreg.llm.line_dedup import without_repeated_lines
from tests.llm.conftest import frame


def cut(docs):
    return {r["doc_id"]: (r["text"], r["lines_removed"]) for r in without_repeated_lines(docs).collect()}


def test_later_occurrences_go(spark):
    texts = ["a\nb\nc\nd", "x\na\n\n b \nc\ny", "b\nc\nd\nc", "a\nb", "p\nq\nr\np\nq\nr\np"]
    assert cut(frame(spark, texts)) == {
        0: ("a\nb\nc\nd", 0),
        1: ("x\n\ny", 3),
        2: ("c", 3),
        3: ("a\nb", 0),  # no earlier text consists of these two lines
        4: ("p\nq\nr", 4),
    }


def test_repeated_texts_of_one_or_two_lines_go(spark):
    texts = ["a", "a\nb", " a ", "a\n\nb\n", "b\na", "a\nb\nc", "b", None]
    assert cut(frame(spark, texts)) == {
        0: ("a", 0),
        1: ("a\nb", 0),
        2: ("", 1),
        3: ("\n", 2),
        4: ("b\na", 0),
        5: ("a\nb\nc", 0),
        6: ("b", 0),
        7: (None, 0),
    }


def test_every_line_survives_somewhere(odd_docs, odd_texts):
    got = cut(odd_docs)
    lines = lambda texts: {line.strip() for t in texts if t for line in t.split("\n")} - {""}
    assert lines(t for t, _ in got.values()) == lines(odd_texts)
    assert got[3] == (None, 0) and got[4] == ("", 0)


def test_clashing_columns_pass_through(spark):
    docs = frame(spark, ["a\nb\nc", "a\nb\nc"]).selectExpr("*", "'mine' as cut", "1 as at", "2 as id", "3 as lines")
    rows = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["cut"], r["at"], r["lines"]) for r in rows] == [("a\nb\nc", "mine", 1, 3), ("", "mine", 1, 3)]


def test_no_documents(no_docs):
    assert without_repeated_lines(no_docs).count() == 0
