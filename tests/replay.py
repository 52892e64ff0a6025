"""The landed pages replayed in plain Python, load by load: what the ingestion jobs must give."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import types as T

from cadence.sources.pages import ENDPOINTS

#: Where each endpoint's items go: owner column, id column, whether items are ranked, the relation of the links.
USER_PARTS = {
    "user_top_tracks": ("track", True, "top_track"), "user_saved_tracks": ("track", False, "saved_track"),
    "user_playlists": ("playlist", False, "playlist"), "user_top_artists": ("artist", True, "top_artist"),
    "user_followed_artists": ("artist", False, "followed_artist"), "user_saved_albums": ("album", False, "saved_album")}
CATALOG_PARTS = {
    "playlist_tracks": ("track", False, "playlist_track"), "artist_top_tracks": ("track", True, "artist_top_track"),
    "artist_albums": ("album", False, "artist_album"), "album_tracks": ("track", False, "album_track")}
TRACK_ORDER = ["user_top_tracks", "user_saved_tracks", "playlist_tracks", "artist_top_tracks", "album_tracks"]


def lower_keys(pairs: list[tuple]) -> dict:
    return {k.lower(): v for k, v in pairs}


def fits(value, declared: T.DataType) -> bool:
    if value is None:
        return True
    if isinstance(declared, T.StructType):
        return isinstance(value, dict) and all(fits(value.get(f.name), f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(value, list) and all(fits(x, declared.elementType) for x in value)
    kinds = {T.StringType: str, T.IntegerType: int, T.BooleanType: bool, T.DoubleType: (int, float)}[type(declared)]
    return isinstance(value, kinds) and isinstance(value, bool) == (kinds is bool)


class Replay:
    """Everything that the pages of some loads say."""

    def __init__(self, pages: list):
        self.rejected, self.items, self.pages = {}, defaultdict(list), defaultdict(set)
        self.time, self.raw = {}, defaultdict(list)
        for p in sorted({tuple(p) for p in pages}, key=lambda p: (p[0], p[1], p[2], p[3], p[5])):
            load, endpoint, owner, number, body, landed = p
            self.time[load] = min(self.time.get(load, landed), landed)
            self.pages[load, endpoint, owner].add((number, landed, body))
            schema, path, wrapper = ENDPOINTS[endpoint]
            try:
                document = json.loads(body, object_pairs_hook=lower_keys)
            except ValueError:
                self.rejected[load, endpoint, owner, number] = "invalid_json"
                continue
            if not fits(document, schema):
                self.rejected[load, endpoint, owner, number] = "type_mismatch"
                continue
            entries = document
            for part in (path or "").split(".") if path else []:
                entries = (entries or {}).get(part)
            entries = (entries or []) if path else [document]
            items = [(x or {}).get(wrapper) if wrapper else x for x in entries]
            self.raw[load, endpoint] += items
            self.items[load, endpoint, owner] += [x for x in items if x and (x.get("id") or endpoint == "user_profile")]
        self.order = sorted(self.time, key=lambda load: (self.time[load], load))

    def rows(self, endpoint: str) -> dict[tuple, tuple[int, dict]]:
        """(load, owner, id) -> largest rank and first copy."""
        out = {}
        for (load, found, owner), items in self.items.items():
            for rank, item in enumerate(items if found == endpoint else [], 1):
                out[load, owner, item["id"]] = (rank, out.get((load, owner, item["id"]), (0, item))[1])
        return out

    def features(self, load: str) -> dict[str, dict]:
        return {x["id"]: x for (at, endpoint, _), items in self.items.items() if (at, endpoint) == (load, "audio_features") for x in items}

    def tracks(self, load: str) -> dict[str, tuple]:
        """The chosen copy of each track of a load: its fields and the endpoint that it came from."""
        best = {}
        for place, endpoint in enumerate(TRACK_ORDER):
            for (at, owner, track), (_, item) in self.rows(endpoint).items():
                if at == load:
                    album = "" if endpoint == "album_tracks" else (item.get("album") or {}).get("id") or ""
                    best.setdefault(track, []).append((album == "", place, owner, album, item))
        out, features = {}, self.features(load)
        for track, copies in best.items():
            _, place, _, album, item = min(copies, key=lambda c: c[:3])
            found = features.get(track) or {}
            popularity = 0 if place == 4 else item.get("popularity") or 0
            out[track] = (item.get("name") or "", tuple(a.get("id") for a in item.get("artists") or []), album, popularity,
                          item.get("duration_ms") or 0, float(found.get("tempo") or 0), found.get("time_signature") or 0,
                          TRACK_ORDER[place])
        return out

    def links(self, parts: dict) -> list[tuple]:
        """(load, owner, relation, target, rank) of all listings, loads in their order."""
        return [(load, owner, relation, target, rank if ranked else None)
                for at in self.order for endpoint, (_, ranked, relation) in parts.items()
                for (load, owner, target), (rank, _) in self.rows(endpoint).items() if load == at]

    def merged_links(self, stored: list, parts: dict) -> dict[tuple, tuple]:
        """The link table after all loads: key -> rank, created_at, updated_at."""
        out = {tuple(r)[:3]: tuple(r)[3:] for r in stored}
        for load, owner, relation, target, rank in self.links(parts):
            time, key = self.time[load], (owner, relation, target)
            if rank is not None:
                out[key] = (rank, out.get(key, (0, time))[1], time)
            else:
                out.setdefault(key, (None, time, time))
        return out

    def complete(self, ends: list) -> set[str]:
        landed = defaultdict(set)
        for (load, endpoint, owner), pages in self.pages.items():
            landed[load] |= {(endpoint, owner, number) for number, _, _ in pages}
        return {e.load_id for e in ends if len(landed[e.load_id]) >= e.pages}
