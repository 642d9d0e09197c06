"""The command line finds every query function."""

from basketlens.__main__ import available_queries


def test_every_query_is_available():
    names = set(available_queries())
    for expected in ("retail_preprocess", "country_churn_rate", "stream_rfm_profile", "parse_invoice_csv",
                     "select_k", "cleaning_audit", "customer_sql_view", "gmm_cluster_profile"):
        assert expected in names
    assert "rfm_rows" in names and "typed_lines" in names
