"""Connected components of small graphs."""

import random

from tessera.llm import components


def test_components_of_chains_stars_and_repeated_links(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 40)
    links = [*zip(nodes[:25], nodes[1:25]), *((nodes[25], x) for x in nodes[26:]), (nodes[25], nodes[26]), (2000, 2000), (None, 3000)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = {x: min(part) for part in (nodes[:25], nodes[25:]) for x in part}
    assert sorted(map(tuple, found)) == sorted(wanted.items())
    assert not components.connected_components(spark.createDataFrame([], "a long, b long")).count()


def test_finished_components_are_not_worked_out_again(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "write_table", lambda df, path, real=components.write_table: (written.append(path), real(df, path))[1])
    found = components.connected_components(spark.createDataFrame([(1, 5), (1, 6), (7, 1), (3, 2)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (6, 1), (7, 1)]
    assert len(written) == 1
