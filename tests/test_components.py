"""Components of long chains of articles. All articles are made up for the test."""

from tickerlake.operators import graph


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    order = [f"T{i * 37 % 101:03}" for i in range(101)]
    items = [(i, 0, f"{a},{b}") for i, (a, b) in enumerate(zip(order, order[1:]))] + [(900, 0, "X, Y,X"), (901, 0, "Z"), (902, 0, None)]
    rounds, step = [], graph._links_to_least
    monkeypatch.setattr(graph, "_links_to_least", lambda links: rounds.append(1) or step(links))
    found = graph.connected_components(spark.createDataFrame(items, "response_id long, pos int, related string")).collect()
    assert sorted(map(tuple, found)) == sorted([(t, "T000", 101) for t in order] + [("X", "X", 2), ("Y", "X", 2)])
    assert len(rounds) <= 2 * 10
