import numpy as np
from tessera.plans import svm


def sparse(spark, points):
    rows = [(i, [j for j, v in enumerate(p) if v], [float(v) for v in p if v]) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "line_id long, indices array<int>, values array<double>").repartition(3)


def test_wide_lines_belong_to_different_components(spark, sf001):
    rows = svm.gmm_wide_vectors(spark, sf001).collect()
    assert len({r.cluster for r in rows}) > 1
    for r in rows:
        assert abs(sum(r.probability) - 1) < 1e-6 and r.cluster == max(range(3), key=lambda i: (r.probability[i], -i))
    assert max(abs(p - 1 / 3) for r in rows for p in r.probability) > 0.1
