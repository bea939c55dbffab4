"""Serving across a publish against a replay in plain Python, one event after the other."""

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from cadenza.operators import catalog as cat
from cadenza.operators.releases import with_valid_lists
from cadenza.plans import common, feedback, publishing
from cadenza.sources import snapshots as snap


def pick(ranking, tag, user, seq):
    return ranking[int(md5(f"42|{tag}|{user}|{seq}".encode()).hexdigest()[:15], 16) % len(ranking)]


def replay(spark, root, publish_seq):
    """Answers by request seq."""
    ranked = lambda catalog: [r.track_id for r in cat.popularity_ranking(catalog).orderBy("rank").collect()]
    ranking, delivered = ranked(common.catalog(spark, root)), ranked(common.delivered_catalog(spark, root))
    lists = {r.user_id: r.tracks for r in common.prefs(spark, root).collect()}
    stored = {r.user_id: r.recommendation for r in common.prior_recs(spark, root).collect()}
    new_lists = {r.user_id: r.tracks for r in feedback.preference_lists(spark, root).collect()}
    events = [(r.seq, 0, r.user_id) for r in common.requests(spark, root).collect()] + [(r.seq, 1, r.user_id) for r in common.accepted(spark, root).collect()]
    first_default, answers, published = common.first_default(spark, root), {}, False
    for seq, is_listen, user in sorted(events):
        if seq >= publish_seq and not published:
            ranking, published = delivered, True
            lists.update(new_lists)
            stored.update({u: tracks[0] for u, tracks in new_lists.items()})
        if is_listen:
            tracks = lists.get(user)
            stored[user] = pick(ranking, "listen_pick", user, seq) if tracks is None else tracks[0] if tracks else first_default
        else:
            answers[seq] = (user, stored.get(user) or pick(ranking, "request_pick", user, seq), bool(stored.get(user)))
    return answers


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_answers_equal_a_replay(spark, request, folder, out_dir):
    root = request.getfixturevalue(folder)
    requests = common.requests(spark, root)
    publish_seq = requests.approxQuantile("seq", [0.5], 0)[0]  # a request's own seq: it sees the new state
    answers = publishing.serve_across_publish(spark, root, int(publish_seq), out_dir)
    found = {r.seq: (r.user_id, r.recommendation, r.cache_hit) for r in answers.collect()}
    assert len(found) == requests.count()
    assert found == replay(spark, root, int(publish_seq))
    assert answers.where(F.col("cache_hit") == F.col("fallback_used")).isEmpty()
    assert {name: snap.latest_complete(spark, out_dir, name) for name in ("ranking", "prefs", "current_rec", "answers")} == {"ranking": 2, "prefs": 2, "current_rec": 1, "answers": 1}


def test_lists_are_valid_until_the_next_one_of_the_user(spark):
    releases = spark.createDataFrame([("U1", ["a"], 10), ("U1", ["b"], 20), ("U2", ["c"], 10), ("U1", ["d"], 30)], "user_id string, tracks array<string>, seq long")
    events = spark.createDataFrame([(user, seq) for user in ("U1", "U2", "U3") for seq in (9, 10, 19, 20, 35)], "user_id string, seq long")
    found = {(r.user_id, r.seq): r._tracks and r._tracks[0] for r in with_valid_lists(events, releases).collect()}
    assert [found["U1", s] for s in (9, 10, 19, 20, 35)] == [None, "a", "a", "b", "d"]
    assert [found["U2", s] for s in (9, 10, 35)] == [None, "c", "c"]
    assert found["U3", 10] is None
