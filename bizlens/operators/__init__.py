"""DataFrame operators shared by the suites."""

from bizlens.operators.lookup import with_list_names
from bizlens.operators.ordering import (best_per_group, counted, expand_copies,
                                        latest_by_date, number_rows, positions,
                                        quantile_buckets)
from bizlens.operators.relation import linear_relation

__all__ = ["best_per_group", "counted", "expand_copies", "latest_by_date", "linear_relation",
           "number_rows", "positions", "quantile_buckets", "with_list_names"]
