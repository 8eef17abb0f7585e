"""vitrine: Spark jobs that turn captured storefront traffic into a product catalog.

The package reads tables of captured catalog-API calls, rendered HTML pages and
image downloads, normalizes the products they describe, removes duplicates in
crawl order, attaches embeddings and merges the result into a product table.
Every step is a DataFrame transformation; Python runs on executors only for the
HTML parse and the caller-supplied encoders.
"""

from vitrine.profile import SiteProfile, DEFAULT_PROFILE

__all__ = ["SiteProfile", "DEFAULT_PROFILE"]
