import math
import random
from statistics import median

from rdfloom.operators.value_summary import summary_by


def test_medians_are_those_of_sorted_values(spark):
    rng = random.Random(5)
    rows = [(g, h, round(rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-3, 3), rng.randrange(4)))
            for g in ("a", "b", None) for h in (1, None) for _ in range(rng.randrange(1, 200))]
    rows += [("one", 1, 5.0), ("two", 1, -1.0), ("two", 1, 1e300), ("zero", 1, 0.0), ("zero", 1, -0.0), ("zero", 1, 5e-324)]
    odd = [("a", 1, None), ("a", 1, math.inf), ("b", 1, math.nan), ("none", 1, None)]
    found = summary_by(spark.createDataFrame(rows + odd, "g string, h int, value double"), ["g", "h"]).collect()
    groups = {}
    for g, h, v in rows:
        groups.setdefault((g, h), []).append(v)
    assert len(found) == len(groups)
    assert {(r.g, r.h): (r.n, r.median, r.lowest, r.highest) for r in found} == {
        k: (len(v), median(v), min(v), max(v)) for k, v in groups.items()}
