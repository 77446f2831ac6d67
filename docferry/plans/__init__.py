"""Query plan helpers that keep joins, aggregations and windows balanced under heavy key skew."""
