from decimal import Decimal as D

import pytest

from marquee import jobs
from tests.golden import write_delivery


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(str(tmp_path_factory.mktemp("golden")))


def _key(r):
    return tuple((x is None, x) for x in r)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_genre_popularity(spark, delivery):
    got = {(g, n, y, float(a) if a is not None else None) for g, n, y, a in rows(jobs.genre_popularity_by_year(spark, delivery))}
    assert got == {("Horror", 2, 1915, 2.0), ("Horror", 2, 2017, 20.25),
                   ("Science Fiction", 1, 2017, 30.0), ("Comedy", 1, 2017, 4.25)}


def test_best_rated(spark, delivery):
    assert rows(jobs.best_rated_by_year(spark, delivery)) == [
        ("Fog Lantern", D("4.0"), 1915), ("Zinc Garden", D("5.0"), 2017)]
    assert rows(jobs.best_rated_by_year_argmax(spark, delivery)) == [
        ("Attic Steps", D("5.0"), 2017), ("Cellar Door", D("4.0"), 1915)]


def test_top_genre_of_year(spark, delivery):
    got = rows(jobs.top_genre_of_year(spark, delivery))
    assert [(g, n, y) for g, n, y, _ in got] == [("Science Fiction", 1, 2017)]


def test_director_flags(spark, delivery):
    got = [tuple(r) for r in jobs.director_genre_flags(spark, delivery).collect()]
    z = D("0.00")
    expected = sorted([
        ("Ada", None, "Attic Steps", True, False, D("500.00"), z),
        ("Ada", "Blue Orbit", "Blue Orbit", True, True, D("900.00"), D("900.00")),
        ("Bo", "Blue Orbit", "Blue Orbit", True, True, D("900.00"), D("900.00")),
        ("Bo", "Dust Signal", None, False, True, z, D("300.00")),
        ("Cy", None, "Cellar Door", True, False, z, z),
        ("Cy", None, None, False, False, z, z),
        ("Cy", None, None, False, False, z, z),
        ("Di", None, "Fog Lantern", True, False, D("200.00"), z),
    ], key=_key)
    assert sorted(got, key=_key) == expected


def test_questions(spark, delivery):
    assert rows(jobs.top_horror_directors_by_revenue(spark, delivery)) == [
        ("Ada", "Attic Steps", D("500.00")), ("Di", "Fog Lantern", D("200.00"))]
    assert rows(jobs.top_horror_only_directors(spark, delivery)) == [
        ("Di", "Fog Lantern", D("200.00"))]
    assert rows(jobs.best_rated_in_years(spark, delivery)) == [("Fog Lantern", D("4.0"), 1915)]


def test_quality_probes(spark, delivery):
    assert rows(jobs.orphan_credits(spark, delivery)) == [(99, 1)]
    assert rows(jobs.orphan_ratings(spark, delivery)) == [(8, 1)]
    assert [r[0] for r in rows(jobs.unlinked_movies(spark, delivery))] == [60]
    counts = {r[0]: r[1:] for r in rows(jobs.reconcile_counts(spark, delivery))}
    assert counts["load_movies"] == (7, 7, 0, 0, True)
    assert counts["load_ratings"] == (8, 8, 0, 0, True)
    assert all(r[-1] for r in rows(jobs.reconcile_sums(spark, delivery)))


def test_director_analyses(spark, delivery):
    film = {r[0]: r[1:] for r in rows(jobs.director_filmography(spark, delivery))}
    assert film["Ada"] == (2, 2, 2017, 2017, D("1400.00"))
    assert film["Cy"] == (3, 2, 1915, 2017, D("0.00"))
    comps = {r[0]: r[1:] for r in rows(jobs.director_collaboration_components(spark, delivery))}
    assert comps["Bo"] == ("Ada", 2) and comps["Ada"] == ("Ada", 2)
    assert comps["Cy"] == ("Cy", 1)
