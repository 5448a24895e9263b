"""Changes between masters, recommendations and late-delivery risk against direct computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import delivery_risk, recommendations
from marketlens.plans.changes import master_changes
from marketlens.sources.inputs import read_raw, type_input
from tests.conftest import data_dir


def test_changes_count_repeated_rows(spark):
    schema = "order_id string, a string, b string, geolocation_lat double, geolocation_lng double"
    at = (1.5, -2.5)
    old = [("same", "x", None, *at)] * 2 + [("moved", None, "x", *at), ("gone", "x", "x", None, None), ("fewer", "x", "y", *at), ("fewer", "x", "y", *at), ("far", "x", "y", 1.0, 1.0)]
    new = [("same", "x", None, 1.5000004, -2.5)] * 2 + [("moved", "x", None, *at), ("new", "x", "x", None, 1.0), ("fewer", "x", "y", *at), ("far", "x", "y", 1.0, 1.00001)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    got = {tuple(r) for r in master_changes(old, new).collect()}
    assert got == {("moved", "changed", 1, 1), ("gone", "removed", 1, 0), ("new", "added", 0, 1), ("fewer", "changed", 1, 0), ("far", "changed", 1, 1)}
    assert master_changes(old, old).collect() == []


def test_changes_between_real_masters(spark, small_dir):
    m = jobs.build_master(spark, small_dir)
    old = m.where("coalesce(order_purchase_timestamp < '2023-01-01', true)")
    new = m.where("coalesce(order_purchase_timestamp > '2021-06-01', true)").withColumn("price", F.when(F.col("customer_state") == "rj", F.col("price") + 1).otherwise(F.col("price")).cast("decimal(12,2)"))
    sides = [Counter(tuple(r) for r in side.collect()) for side in (old, new)]
    want = defaultdict(lambda: [0, 0])
    for i, (one, two) in enumerate((sides, sides[::-1])):
        for row, n in (one - two).items():
            want[row[0]][i] += n
    has = [{row[0] for row in side} for side in sides]
    kind = lambda o: "changed" if o in has[0] and o in has[1] else "removed" if o in has[0] else "added"
    assert {tuple(r) for r in master_changes(old, new).collect()} == {(o, kind(o), *n) for o, n in want.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recommendations(spark, scale):
    folder = data_dir(scale)
    read = lambda name, *columns: {tuple(r) for r in read_raw(spark, folder, name).select(*columns).collect() if None not in r}
    baskets, person = defaultdict(set), dict(read("market_customers", "customer_id", "customer_unique_id"))
    for order, product in read("order_items", "order_id", "product_id"):
        baskets[order].add(product)
    together = Counter(pair for products in baskets.values() for pair in permutations(products, 2))
    partners, number, bought = defaultdict(dict), Counter(p for b in baskets.values() for p in b), defaultdict(set)
    for (a, b), n in together.items():
        partners[a][b] = n
    for order, customer in read("market_orders", "order_id", "customer_id"):
        if customer in person:
            bought[person[customer]] |= baskets.get(order, set())
    want = set()
    for who, products in bought.items():
        scores = Counter()
        for p in products:
            scores.update(partners[p])
        best = sorted((-n, -number[p], p) for p, n in scores.items() if p not in products)[:5]
        want |= {(who, i, p, -n) for i, (n, _, p) in enumerate(best, 1)}
    got = [tuple(r) for r in jobs.product_recommendations(spark, folder).collect()]
    assert len(got) == len(want) > 50 and set(got) == want


def made_up_baskets(seed=3, products=60, persons=400):
    """(person, order, products) of invented buyers, most of whom share a few popular products."""
    draw = random.Random(seed)
    names, popular = [f"p{i:02}" for i in range(products)], [1 / (i + 1) for i in range(products)]
    orders = [(f"c{draw.randrange(persons)}", f"o{i}", set(draw.choices(names, popular, k=draw.choice([1, 1, 2, 3])))) for i in range(900)]
    return orders + [("many", f"m{i}", {names[i]}) for i in range(20)]


@pytest.mark.parametrize("depth", [7, 12, 1000])
def test_recommendations_from_the_best_partners_are_exact(spark, depth):
    baskets = made_up_baskets()
    together, number, bought, want = defaultdict(Counter), Counter(p for *_, b in baskets for p in b), defaultdict(set), set()
    for who, _, products in baskets:
        bought[who] |= products
        for a, b in permutations(products, 2):
            together[a][b] += 1
    for who, products in bought.items():
        scores = sum((together[p] for p in products), Counter())
        best = sorted((-n, -number[p], p) for p, n in scores.items() if p not in products)[:5]
        want |= {(who, i, p, -n) for i, (n, _, p) in enumerate(best, 1)}
    orders = spark.createDataFrame([(o, o) for _, o, _ in baskets], "order_id string, customer_id string")
    people = spark.createDataFrame([(o, who) for who, o, _ in baskets], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(o, p) for _, o, b in baskets for p in b], "order_id string, product_id string")
    got = [tuple(r) for r in recommendations.recommendations(orders, people, items, depth=depth).collect()]
    assert len(got) == len(want) and set(got) == want


def test_late_delivery_risk(spark, tmp_path):
    folder, model = data_dir("sf0.1"), str(tmp_path / "model")
    rows = jobs.late_delivery_risk(spark, folder, model_path=model).collect()
    known = [(r.late_risk, r.late) for r in rows if r.late is not None]
    assert len(known) > 500 and all(0 <= r.late_risk <= 1 for r in rows)

    inputs = {name: type_input(read_raw(spark, folder, name), name) for name in ("market_orders", "market_customers", "order_items", "products", "sellers")}
    since = F.lit("2023-07-01").cast("timestamp_ntz")
    share = inputs["market_orders"].where(F.col("order_purchase_timestamp") < since).agg(F.avg(delivery_risk.late())).first()[0]
    assert sum((p - late) ** 2 for p, late in known) < sum((share - late) ** 2 for _, late in known)
    ranks = {r: i for i, r in enumerate(sorted({p for p, _ in known}))}
    lates, others = Counter(ranks[p] for p, late in known if late), Counter(ranks[p] for p, late in known if not late)
    below, won = 0, 0.0
    for rank in range(len(ranks)):
        won += lates[rank] * (below + others[rank] / 2)
        below += others[rank]
    assert won / (sum(lates.values()) * below) > 0.65

    # What happens after the purchase changes no risk, also with the stored model.
    new = inputs["market_orders"].where(F.col("order_purchase_timestamp") >= since)
    new = new.withColumns({c: F.lit(None).cast("timestamp_ntz") for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")})
    again = PipelineModel.load(model).transform(delivery_risk.known_at_purchase(new.withColumn("order_status", F.lit("created")), *list(inputs.values())[1:]))
    again = {r.order_id: r.probability[1] for r in again.select("order_id", "probability").collect()}
    assert {r.order_id: pytest.approx(r.late_risk) for r in rows} == again


def test_risk_without_a_past(spark):
    folder = data_dir("sf0.001")
    assert {r.late_risk for r in jobs.late_delivery_risk(spark, folder, since="2020-01-01").collect()} == {0.5}
