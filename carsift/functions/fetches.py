"""SQL predicates that classify fetch log rows. They never evaluate to null."""

IS_SUCCESSFUL = "(status IS NOT NULL AND status = 200 AND html IS NOT NULL)"
IS_GONE = "(status IS NOT NULL AND status IN (404, 410))"
IS_REDIRECT = "(status IS NOT NULL AND status >= 300 AND status <= 399)"
IS_DEFINITIVE = f"({IS_SUCCESSFUL} OR {IS_GONE} OR {IS_REDIRECT})"

# Sort key that orders the fetches of a URL from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")
