"""The hot urls, stated in DuckDB SQL; the job recounts its candidates, so its result is exact."""

APPROX_HOT_URLS = """
    SELECT url, count(*) AS fetches, (SELECT count(*) FROM page_fetches) AS total
    FROM page_fetches GROUP BY url HAVING count(*) * 200 >= (SELECT count(*) FROM page_fetches)"""
