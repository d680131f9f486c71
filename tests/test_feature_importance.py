"""The importance report names the features the trees split on."""

from __future__ import annotations

from sieve.operators import models
from sieve.plans import context, trees


def test_importance_is_a_share_of_the_splits(spark, sf0001):
    rows = trees.tree_feature_importance(spark, sf0001).collect()
    assert len(rows) == 410 and all(r["importance"] >= 0 for r in rows)
    for seed in range(10):
        own = {r["name"]: r["importance"] for r in rows if r["seed"] == seed}
        assert abs(sum(own.values()) - 1) < 1e-9
        model = context.lines_holdout(spark, sf0001).tree(seed, trees.STANDARD_TREE)
        names = [r["name"] for r in context.catalog_names(spark, sf0001).orderBy("pos").collect()]
        text = "\n".join(models.tree_debug_text(model))
        assert all((own[n] > 0) == (f"feature {i} " in text) for i, n in enumerate(names))
