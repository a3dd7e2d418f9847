"""Alert rules on made-up week-over-week rows."""

from marketlens.operators import alerts, registry

WOW = (
    "client_name string, business_type string, revenue_7d double, cost_7d double, transactions_7d double, "
    "revenue_prev_7d double, cost_prev_7d double, transactions_prev_7d double, avg_roas_30d double, "
    "avg_conversion_rate_30d double"
)


def test_each_rule_and_precedence(spark):
    rows = [
        # revenue 100 -> 79: rule 1; 100 -> 80 is not below -20%
        ("rev", "hotel", 79.0, 0.0, 10.0, 100.0, 0.0, 10.0, 9.0, None),
        ("flat", "hotel", 80.0, 0.0, 10.0, 100.0, 0.0, 10.0, 9.0, None),
        ("tx", "hotel", 100.0, 0.0, 7.0, 100.0, 0.0, 10.0, 9.0, None),
        ("roas", "beach_club", 100.0, 0.0, 10.0, 100.0, 0.0, 10.0, 2.4, None),
        ("cost", "restaurant", 100.0, 51.0, 10.0, 100.0, 0.0, 10.0, 0.1, None),
        ("all", "hotel", 10.0, 90.0, 1.0, 100.0, 0.0, 10.0, 0.5, None),
        ("none", "restaurant", 100.0, 10.0, 10.0, 0.0, 0.0, 0.0, 0.1, None),
    ]
    wow = spark.createDataFrame(rows, WOW)
    out = alerts.performance_alerts(wow, registry.metric_definitions(spark)).collect()
    status = {r.client_name: r.alert_status for r in out}
    assert status == {
        "rev": "Revenue down >20%",
        "tx": "Transactions down >20%",
        "roas": "ROAS below threshold",
        "cost": "Cost ratio too high",
        "all": "Revenue down >20%",
    }
    # rule order, then revenue descending
    assert [r.client_name for r in out] == ["rev", "all", "tx", "roas", "cost"]
    targets = {r.client_name: r.roas_target for r in out}
    assert targets["roas"] == 5.0 and targets["cost"] is None and targets["rev"] == 4.0
