"""Nested literal cells: round trips of Python's own repr, and dirty cells."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions.literals import parse_python_literal
from marquee.schemas import ID_NAME

# Names include quotes, backslashes, control and non-ASCII characters, and "None".
names = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0xFFFF), max_size=12),
    st.sampled_from(["owl's nest", 'say "hi"', "None", "None Such", "a\xa0b", "back\\slash", "tab\there"]),
)
elements = st.lists(st.fixed_dictionaries({"id": st.integers(-(2**40), 2**40), "name": names}), max_size=5)


@settings(max_examples=60, deadline=None)
@given(st.lists(elements, min_size=1, max_size=20))
def test_repr_round_trip(spark, cells):
    df = spark.createDataFrame([(repr(c),) for c in cells], "cell string")
    got = df.select(parse_python_literal(F.col("cell"), ID_NAME).alias("p")).collect()
    for cell, row in zip(cells, got):
        assert [(e["id"], e["name"]) for e in row["p"]] == [(e["id"], e["name"]) for e in cell]


def test_dirty_cells(spark):
    cells = [
        "[{'id': 1, 'name': \"owl's nest\"}]",
        "[{'id': 1, 'name': None}]",
        "[{'id': 1, 'name': 'a\\xa0b'}]",
        "[{'id': 1, 'name': 'None Such'}]",
        "[]",
        None,
        "nan",
        "[{'id': 1, 'name': 'Hor",  # cut short
    ]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = [r["p"] for r in df.select(parse_python_literal(F.col("cell"), ID_NAME).alias("p")).collect()]
    as_pairs = [None if g is None else [(e["id"], e["name"]) for e in g] for g in got]
    assert as_pairs == [
        [(1, "owl's nest")], [(1, None)], [(1, "a\xa0b")], [(1, "None Such")], [], None, None, None,
    ]
