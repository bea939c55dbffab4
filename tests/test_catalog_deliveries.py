"""Parsing catalog CSV files against Python's csv module, and comparing catalogs against plain dictionaries."""

import csv
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.operators.catalog import CatalogSchemaError
from cadenza.operators.withdrawal import withdraw_tracks
from cadenza.plans import catalog_jobs, common, publishing
from cadenza.sources import snapshots as snap
from cadenza.sources.catalog_csv import parse_catalog_files, read_catalog_csv
from cadenza.sources.tables import read_table

# Files made up for these tests.
FILES = {
    5: 'id,name,artists,popularity\nT1,"a, ""b""\n\n""",x,7\nT1,\x01c\\,"",x\n',
    2: 'genre,album,name,id,artists,popularity\n"","NA", n ,T2,"[\'A\', \'B\']",0.5\n,,,,,\n',
    9: "id,name,artists\n",
}


def plain_records(files):
    found = []
    for _, content in sorted(files.items()):
        for r in csv.DictReader(io.StringIO(content, newline=""), strict=True):
            cell = lambda name: (r[name] or None) if name in r else ""
            try:
                popularity = float(r.get("popularity") or "")
            except ValueError:
                popularity = None
            found.append((len(found), cell("id"), cell("name"), cell("artists"), cell("album"), cell("genre"), popularity))
    return found


def records(df):
    return sorted(tuple(r) for r in df.collect())


def test_cells_records_and_numbers(spark):
    files = spark.createDataFrame(list(FILES.items()), "file_pos long, content string").repartition(3)
    assert records(parse_catalog_files(files)) == plain_records(FILES)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_whole_deliveries(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    files = {r.file_pos: r.content for r in read_table(spark, root, "track_catalog_csv").collect()}
    expected = plain_records(files)
    assert records(catalog_jobs.catalog_csv_ingest(spark, root, out_dir)) == expected
    assert snap.latest_complete(spark, out_dir, "catalog") == 1

    first = lambda rows: {i: row for i, *row in reversed(rows) if i}
    new = first([(i, name, artist, popularity) for _, i, name, artist, _, _, popularity in expected])
    old = first([(r.id, r.name or None, r.artists or None, r.popularity) for r in read_table(spark, root, "track_catalog").orderBy("src_pos").collect()])
    lists = Counter(t for r in common.prefs(spark, root).collect() for t in set(r.tracks))
    change = {i: "added" if i not in old else "removed" if i not in new else "changed" for i in {*old, *new} if old.get(i) != new.get(i)}
    assert {tuple(r) for r in catalog_jobs.catalog_changes(spark, root).collect()} == {(i, c, lists[i]) for i, c in change.items()}
    assert set(change.values()) == {"added", "removed", "changed"}


def test_a_header_without_names_publishes_nothing(spark, tmp_path, out_dir):
    table = spark.createDataFrame([(0, FILES[5]), (1, "id,title,artists\nT1,a,b\n")], "file_pos long, content string")
    table.write.parquet(str(tmp_path / "track_catalog_csv.parquet"))
    with pytest.raises(CatalogSchemaError, match="file 1 .*name"):
        catalog_jobs.catalog_csv_ingest(spark, str(tmp_path), out_dir)
    assert not snap.is_published(spark, out_dir, "catalog")


def test_files_are_read_in_the_order_of_their_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name,artists\nT1,a,x\n")
    (tmp_path / "b.csv").write_text("id,name,artists\n" + "T2,b,x\n" * 500)
    found = read_catalog_csv(spark, f"{tmp_path}/*.csv")
    assert found.where(F.col("src_pos") == 0).first()["id"] == "T1"
    assert found.count() == 501


def plain_withdrawal(lists, current, servable):
    left = {user: [t for t in tracks if t in servable] for user, tracks in lists.items()}
    served = {user: old if old == "" or old in servable else next(iter(left.get(user, [])), "") for user, old in current.items()}
    return {user: (left.get(user), served.get(user)) for user in {*left, *served}}


def test_withdrawn_tracks(spark):
    lists = {"all": ["T1", "T2", "T1"], "some": ["T9", "T2", None, "T9", "T2"], "nothing left": ["T9"], "empty": [], "list only": ["T8", "T1"]}
    current = {"all": "T2", "some": "T9", "nothing left": "T9", "empty": "", "no list": "T8", "served no list": "A title", "null": None}
    tables = [spark.createDataFrame(list(rows.items()), schema) for rows, schema in ((lists, "user_id string, tracks array<string>"), (current, "user_id string, recommendation string"))]
    servable = spark.createDataFrame([("T1",), ("T1",), ("T2",), ("A title",), (None,)], "track_id string")
    once = withdraw_tracks(*tables, servable).cache()
    assert {r.user_id: (r.tracks, r.recommendation) for r in once.collect()} == plain_withdrawal(lists, current, {"T1", "T2", "A title"})
    assert {r.user_id for r in once.collect() if r.new_tracks} == {"some", "nothing left", "list only"}
    assert {r.user_id for r in once.collect() if r.new_recommendation} == {"some", "nothing left", "no list", "null"}
    again = withdraw_tracks(once.where("tracks is not null"), once.where("recommendation is not null"), servable)
    assert again.where("new_tracks or new_recommendation").isEmpty()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rolled_out_catalog(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    found = {r.user_id: (r.tracks, r.recommendation) for r in publishing.roll_out_catalog(spark, root, out_dir).collect()}
    delivered = plain_records({r.file_pos: r.content for r in read_table(spark, root, "track_catalog_csv").collect()})
    servable = {i for _, i, *_ in delivered if i} | {r.title for r in common.defaults(spark, root).collect()}
    lists = {r.user_id: r.tracks for r in common.prefs(spark, root).collect()}
    current = {r.user_id: r.recommendation for r in common.prior_recs(spark, root).collect()}
    assert found == plain_withdrawal(lists, current, servable)
    assert any(found[user][0] != tracks for user, tracks in lists.items())

    ranked = sorted(delivered, key=lambda r: (r[-1] is None, -(r[-1] or 0), r[1] or "", r[0]))
    assert [r.track_id for r in snap.read_latest(spark, out_dir, "ranking").orderBy("rank").collect()] == [r[1] for r in ranked]
    before = {r.user_id: r.seq for r in common.prefs(spark, root).collect()}
    after = {r.user_id: r.seq for r in snap.read_latest(spark, out_dir, "prefs").collect()}
    assert {user for user in before if after[user] != before[user]} == {user for user in lists if lists[user] != found[user][0]}


def test_a_bad_header_rolls_nothing_out(spark, sf01, tmp_path, out_dir):
    for name in ("prior_prefs", "prior_recs", "default_titles"):
        read_table(spark, sf01, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(1, "id,title,artists\nT1,a,b\n")], "file_pos long, content string").write.parquet(str(tmp_path / "track_catalog_csv.parquet"))
    with pytest.raises(CatalogSchemaError):
        publishing.roll_out_catalog(spark, str(tmp_path), out_dir)
    assert not any(snap.is_published(spark, out_dir, name) for name in ("catalog", "ranking", "prefs", "current_rec"))
