"""Nearest stations, filled gaps and level shifts against trying every possibility."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from logflow.operators.change_points import best_cuts
from logflow.operators.stations import nearest_stations
from logflow.queries import weather


def km(a, b):
    """Great-circle distance from the angle between two directions in space."""
    u, v = (np.array([math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)])
            for la, lo in (map(math.radians, p) for p in (a, b)))
    return round(6371 * math.atan2(np.linalg.norm(np.cross(u, v)), u @ v), 3)


def test_nearest_station_anywhere(spark):
    dice = random.Random(6)
    stations = [(f"s{i:02}", dice.uniform(20, 60), dice.uniform(-20, 60)) for i in range(30)]
    stations += [("east", 10.0, 179.9), ("pole", 89.9, 0.0), ("twin-b", -40.0, 20.0), ("twin-a", -40.0, 20.0),
                 ("none", None, 1.0), ("nan", math.nan, 1.0), ("off", 91.0, 0.0)]
    rows = [(i, "?", dice.uniform(-90, 90), dice.uniform(-180, 180)) for i in range(150)]
    rows += [(200, "?", 10.0, -179.9), (201, "?", 89.9, 180.0), (202, "?", -40.0, 20.0), (203, "east", 0.0, 0.0),
             (204, "?", None, 0.0), (205, "?", math.nan, 0.0), (206, "?", 0.0, 181.0), (207, "?", 10.0, -179.9)]
    usable = [s for s in stations if s[1] is not None and abs(s[1]) <= 90]
    expected = {}
    for i, station, lat, lon in rows:
        if station == "?" and lat is not None and not math.isnan(lat) and abs(lon) <= 180:
            expected[i] = min((km((lat, lon), s[1:]), s[0]) for s in usable)
    found = nearest_stations(spark.createDataFrame(rows, "record_id long, station string, latitude double, longitude double"),
                             spark.createDataFrame(stations, "station_key string, lat double, lon double")).collect()
    assert {r.record_id: (r.distance_km, r.nearest_station) for r in found} == expected


def test_no_usable_station(spark):
    rows = spark.createDataFrame([(1, "?", 0.0, 0.0)], "record_id long, station string, latitude double, longitude double")
    assert nearest_stations(rows, spark.createDataFrame([("a", None, 0.0)], "station_key string, lat double, lon double")).count() == 0


def cheapest_cuts(values):
    n, found = len(values), []
    spread = lambda part: sum((x - sum(part) / len(part)) ** 2 for x in part)
    for count in range(n // 5):
        for cuts in combinations(range(5, n - 4), count):
            edges = (0, *cuts, n)
            if all(b - a >= 5 for a, b in zip(edges, edges[1:])):
                cost = sum(spread(values[a:b]) for a, b in zip(edges, edges[1:])) + 2 * math.log(n) * spread(values) / n * count
                found.append((round(cost, 6), count, cuts))
    return [*min(found)[2]]


def test_cuts_are_the_cheapest():
    dice = random.Random(8)
    for _ in range(150):
        n, level = dice.randrange(10, 24), 0
        values = []
        for _ in range(n):
            level += dice.choice([0, 0, 0, 0, 0, 12, -12])
            values.append(level + dice.randrange(3))
        assert best_cuts(np.array(values)) == cheapest_cuts(values)
    assert best_cuts(np.array([7] * 20)) == [] and best_cuts(np.array([0] * 5 + [9] * 5)) == [5]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_change_points_report(spark, data_dir, sf):
    series = defaultdict(dict)
    for r in weather.max_temperature_by_station(spark, f"{data_dir}/{sf}").collect():
        if r.year.isdecimal() and len(r.year) == 4:
            series[r.station][int(r.year)] = r.max_temperature
    expected = {}
    for station, years in series.items():
        order = sorted(years)
        values = [years[y] for y in order]
        edges = [0, *(best_cuts(np.array(values)) if len(values) >= 10 else []), len(values)]
        for a, b, c in zip(edges, edges[1:], edges[2:]):
            expected[station, order[b]] = (pytest.approx(sum(values[a:b]) / (b - a)), pytest.approx(sum(values[b:c]) / (c - b)))
    found = {(r.station, r.year): (r.level_before, r.level_after)
             for r in weather.temperature_change_points(spark, f"{data_dir}/{sf}").collect()}
    assert found == expected


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_carried_temperatures(spark, data_dir, sf):
    last, expected = {}, {}
    rows = weather.observation_archive(spark, f"{data_dir}/{sf}").collect()
    for r in sorted(rows, key=lambda r: (r.station, r.observed_at, r.record_id)):
        if r.temperature is not None and r.quality in {"0", "1", "4", "5", "9"}:
            last[r.station] = r
        known = last.get(r.station)
        expected[r.record_id] = (r.station, known and known.temperature,
                                 known and (r.observed_at - known.observed_at).total_seconds() // 60)
    found = weather.carry_forward(spark, f"{data_dir}/{sf}").collect()
    assert {r.record_id: (r.station, r.temperature, r.age_minutes) for r in found} == expected


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_climate_normals(spark, data_dir, sf):
    mean = lambda groups: {key: sum(values) / len(values) for key, values in groups.items()}
    days, months, normals = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in weather.observation_archive(spark, f"{data_dir}/{sf}").collect():
        if r.temperature is not None and r.quality in {"0", "1", "4", "5", "9"}:
            days[r.station, r.observed_at.date()].append(r.temperature)
    for (station, day), value in mean(days).items():
        months[station, day.year, day.month].append(value)
    for (station, year, month), value in mean(months).items():
        normals[station, month, year - (year - 1991) % 30].append(value)
    found = weather.climate_normals(spark, f"{data_dir}/{sf}").collect()
    assert {(r.station, r.month, r.period_start): (r.years, r.normal) for r in found} == \
        {key: (len(values), pytest.approx(sum(values) / len(values))) for key, values in normals.items()}
