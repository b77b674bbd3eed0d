from geoslab.operators.components import connected_components


def test_components_chain_and_isolated(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 10)], "node long")
    edges = spark.createDataFrame([(5, 3), (3, 9), (2, 7), (9, 8)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4, 5: 3, 6: 6, 7: 2, 8: 3, 9: 3}
