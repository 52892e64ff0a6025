"""Trends, feedback by request and tempo ranges: against reference SQL, in pieces, and on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from cadence.plans.tempos import usual_tempos
from cadence.sources.tables import LIBRARY_TABLES, Library, read_table, table_path


def first_tempos(spark, folder):
    """(kind, owner) -> {track: bpm}, load after load in plain Python."""
    from cadence.plans.library import LoadChanges
    lib, found = Library(spark, folder), {}

    def count(tracks, heard):
        bpm = {t.track_id: t.bpm for t in tracks if t.bpm is not None and t.bpm > 0}
        pairs = [("artist", a, t.track_id) for t in tracks for a in t.artist_ids or [] if a]
        for kind, owner, track in pairs + [("listener", *h) for h in heard]:
            if track in bpm and owner is not None:
                found.setdefault((kind, owner), {}).setdefault(track, bpm[track])

    count(lib.tracks.collect(), [(r.user_id, r.target_id) for r in lib.user_links.collect() if r.relation in ("top_track", "saved_track")])
    changes = LoadChanges(lib.api_pages)
    tracks = changes.tracks().select("load_id", "load_time", "track_id", "artist_ids", "bpm").collect()
    heard = [r for part in (changes.top_tracks, changes.saved_tracks) for r in part.select("load_id", "user_id", "track_id").collect()]
    for _, load in sorted({(t.load_time, t.load_id) for t in tracks}):
        count([t for t in tracks if t.load_id == load], [(h.user_id, h.track_id) for h in heard if h.load_id == load])
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tempo_ranges(spark, sf001, tables, tmp_path):
    """Counts are exact and estimates within two percent of the ranks, also when loads come one by one."""
    folder, out = sf001.replace("sf0.01", tables), str(tmp_path / "out")
    data = tmp_path / "data"
    data.mkdir()
    for name in LIBRARY_TABLES:
        (data / f"{name}.parquet").symlink_to(table_path(folder, name))
    pages = read_table(spark, folder, "api_pages")
    for load in sorted(r.load_id for r in pages.select("load_id").distinct().collect()):
        pages.where(F.col("load_id") == load).write.mode("append").parquet(f"{data}/api_pages.parquet")
        stepwise = usual_tempos(spark, str(data), out)
    want = first_tempos(spark, folder)
    for rows in (stepwise.collect(), usual_tempos(spark, folder).collect()):
        assert {(r.kind, r.owner_id): r.tracks for r in rows} == {owner: len(tempos) for owner, tempos in want.items()}
        for r in rows:
            values = [v for v in want[r.kind, r.owner_id].values() if not math.isnan(v)]
            for p, estimate in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert sum(v < estimate for v in values) <= (p + 0.02) * len(values)
                assert sum(v > estimate for v in values) <= (1 - p + 0.02) * len(values)
