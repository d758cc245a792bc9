"""The wide views and the exceedance report worked out in plain Python."""

import itertools
from collections import defaultdict

from tests.helpers import duck_rows

LABELS = ("sample_datetime", "area_name", "station_name", "station_state", "station_active", "fc")
POSITIONS = ("sample_datetime", "area_name", "station_id", "station_name", "long", "lat", "fc")
BASIC = ("sample_datetime", "area_name", "station_id", "station_name", "fc")


def wide_rows(data, columns, slots, strict=False, state=None, limit=None):
    """A row for each fc sample and each choice of one same-visit value for every slot.

    ``slots`` are (type, depth) with a depth of any, surface or bottom. ``strict`` takes the largest value
    instead of each, reads "any" as surface, and leaves out rows of other states.
    """
    areas = dict(duck_rows(data, "SELECT id, name FROM growing_areas"))
    names = ("station_id", "station_name", "station_state", "station_active", "area_id", "lat", "long")
    stations = {r[0]: dict(zip(names, r)) for r in duck_rows(
        data, "SELECT id, name, state, active, area_id, lat, long FROM sampling_stations")
        if state in (None, r[2])}
    visits, anchors = defaultdict(list), []
    for time, station, kind, depth, value in duck_rows(
            data, "SELECT sample_datetime, station_id, type, sample_depth_type, value FROM stored_samples"):
        value = None if value != value else value
        if time is not None and station is not None:
            visits[time, station].append((kind, {None: "surface", "B": "bottom"}.get(depth), value))
        if kind == 1 and (limit is None or value is not None and value > limit):
            anchors.append((time, station, value))
    out = []
    for time, station, fc in anchors:
        if strict and state and station not in stations:
            continue
        label = {"sample_datetime": time, "fc": fc, **stations.get(station, {}), "station_id": station}
        label["area_name"] = areas.get(label.get("area_id"))
        choices = []
        for kind, depth in slots:
            depth = "surface" if strict and depth == "any" else depth
            found = [v for k, d, v in visits.get((time, station), ()) if k == kind and depth in ("any", d)]
            if strict:
                found = [max((v for v in found if v is not None), default=None)]
            choices.append(found or [None])
        out += [tuple(label.get(c) for c in columns) + x for x in itertools.product(*choices)]
    return out


WIDE = [(2, "surface"), (2, "bottom"), (3, "any"), (3, "bottom"), (4, "any"), (5, "any"), (5, "bottom"),
        (6, "any"), (7, "any"), (8, "any")]


def exceedances(data):
    return wide_rows(data, POSITIONS, [(2, "any"), (3, "any")], limit=100)
