"""Column expressions that classify requests as campaign views, reward issues or other traffic.

The expressions read the ``http_method`` and ``http_path`` columns. Matching is case-sensitive, and
values are not trimmed or URL-decoded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stampcard.functions.numbers import numeric_id

# HTTP method and path prefix of the two tracked routes.
VIEW_ROUTE = ("GET", "/campaigns/")
ISSUE_ROUTE = ("POST", "/rewards/")


def _matches_route(method: str, prefix: str) -> Column:
    return (F.col("http_method") == method) & F.col("http_path").startswith(prefix)


def _extract_raw_id(method: str, prefix: str) -> Column:
    path_suffix = F.substr("http_path", F.lit(len(prefix) + 1))
    return F.when(
        _matches_route(method, prefix), F.substring_index(path_suffix, "/", 1)
    )


def is_view() -> Column:
    """Return whether the request is a campaign view. Supports Parquet predicate pushdown."""
    return _matches_route(*VIEW_ROUTE)


def is_issue() -> Column:
    """Return whether the request issues a reward. Supports Parquet predicate pushdown."""
    return _matches_route(*ISSUE_ROUTE)


def raw_campaign_id() -> Column:
    """Extract a campaign view's raw id, possibly empty or non-numeric. Null for other requests."""
    return _extract_raw_id(*VIEW_ROUTE)


def raw_reward_id() -> Column:
    """Extract a reward issue's raw id, possibly empty or non-numeric. Null for other requests."""
    return _extract_raw_id(*ISSUE_ROUTE)


def viewed_campaign_id() -> Column:
    """Return the numeric id of the viewed campaign, or null if there is none."""
    return numeric_id(raw_campaign_id())


def issued_reward_id() -> Column:
    """Return the numeric id of the issued reward, or null if there is none."""
    return numeric_id(raw_reward_id())
