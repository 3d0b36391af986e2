"""Line templates against splitting all lines group by group."""

import random
import re
from collections import defaultdict
from datetime import datetime

import pytest

from logflow.operators.templates import line_templates
from logflow.queries import logs
from tests import brute_force as bf


def templates(rows, most=10):
    groups = defaultdict(list)
    for line_id, text in rows:
        tokens = ["<*>" if re.search("[0-9]", t) else t for t in re.findall(r"[^ \t]+", text)]
        groups[len(tokens),].append((line_id, tokens))
    for position in range(max((key[0] for key in groups), default=0)):
        split = defaultdict(list)
        for key, members in groups.items():
            if position < key[0]:
                wide = len({tokens[position] for _, tokens in members}) > most
                for line_id, tokens in members:
                    tokens[position] = "<*>" if wide else tokens[position]
                    split[(*key, tokens[position])].append((line_id, tokens))
            else:
                split[key] += members
        groups = split
    found = defaultdict(list)
    for key, members in groups.items():
        found[" ".join(key[1:])] += [line_id for line_id, _ in members]
    return {template: (len(ids), min(ids)) for template, ids in found.items()}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_lines_without_a_message(spark, data_dir, sf):
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{data_dir}/{sf}/rpc_log_lines.parquet").collect()}
    for line_id, *_ in bf.normalized(list(lines.items())):
        del lines[line_id]
    for line_id, line in lines.items():
        try:
            datetime.strptime(re.match(r"[0-9-]{10} [0-9:]{8},[0-9]{3}", line)[0], "%Y-%m-%d %H:%M:%S,%f")
            lines[line_id] = line[23:]
        except (TypeError, ValueError):
            pass
    found = {r.template: (r.lines, r.line_id) for r in logs.log_templates(spark, f"{data_dir}/{sf}").collect()}
    assert found == templates(lines.items())


@pytest.mark.parametrize("at_once", [3, 40, 50_000])
def test_groups_of_any_size(spark, at_once):
    dice = random.Random(at_once)
    words = ["get", "put", "x1", "<*>", "é", *(f"user{chr(97 + i)}" for i in range(14))]
    rows = [(i, dice.choice([" ", "\t "]).join(dice.choice(words[:dice.choice([2, 5, 19])]) for _ in range(dice.randrange(5))))
            for i in range(400)]
    table = spark.createDataFrame(rows, "line_id long, text string").repartition(3)
    found = {r.template: (r.lines, r.line_id) for r in line_templates(table, at_once=at_once).collect()}
    assert found == templates(rows)
