"""Site-specific constants of one storefront, gathered in one value."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SiteProfile:
    """Everything that differs from one storefront to the next.

    ``compat`` switches the handful of rules where the original crawler had
    evident defects (price cut at a comma, constant gender, nested sizes
    repeated, ...) back to that behaviour; the default is the corrected rule.
    """

    origin: str = "https://shop.example.com"
    locale_prefix: str = "/shop/eu"
    image_template_prefix: str = "https://img.example.com/i/"
    image_host: str = "img.example.com"
    alternate_image_host: str = "img2.example.com"
    brand: str = "Acme"
    source: str = "scraper"
    currency: str = "EUR"
    second_hand: bool = False
    page_size: int = 90
    last_offset: int = 990
    catalog_path: str = "/api/storefront/catalog"
    embedding_width: int = 768
    min_embedding_text: int = 10
    compat: bool = False

    # Where a catalog response may hold its product list, in order of preference.
    product_list_paths: tuple[str, ...] = (
        "$.data.category.products",
        "$.data.category.productList",
        "$.data.category.items",
        "$.data.products",
    )
    # Field aliases of a raw API product, in order of preference.
    id_aliases: tuple[str, ...] = ("id", "productId", "itemId")
    title_aliases: tuple[str, ...] = ("name", "title", "displayName")
    url_aliases: tuple[str, ...] = ("productPageUrl", "url", "productUrl", "link")
    description_aliases: tuple[str, ...] = ("shortDescription", "description")
    gender_url_aliases: tuple[str, ...] = ("productPageUrl", "url")
    # Price keys: inside a price object, a sale price object and a member price object.
    price_keys: tuple[str, ...] = ("originalPrice", "discountPrice", "value", "amount", "price")
    sale_price_keys: tuple[str, ...] = ("value", "amount")
    member_price_keys: tuple[str, ...] = ("originalPrice", "discountPrice")
    # Image set keys, in order of preference.
    image_set_keys: tuple[str, ...] = ("primaryFaceOutImage", "primaryHoverImage", "prodImage")
    # Gender codes.
    male_codes: tuple[str, ...] = ("M", "MALE", "MAN")
    female_codes: tuple[str, ...] = ("F", "FEMALE", "WOMAN")

    # CSS selectors read from product pages, in order of preference.
    title_selectors: tuple[str, ...] = (
        'h1[data-testid="product-title"]',
        "h1.product-title",
        "h1",
        '[data-testid="product-name"]',
        ".product-name",
    )
    price_selectors: tuple[str, ...] = (
        '[data-testid="product-price"]',
        ".product-price",
        ".price",
        '[class*="price"]',
        '[data-testid="price"]',
    )
    image_selectors: tuple[str, ...] = (
        'img[data-testid="product-image"]',
        "img.product-image",
        ".product-image img",
    )
    description_selectors: tuple[str, ...] = (
        '[data-testid="product-description"]',
        ".product-description",
        ".product-details",
    )
    size_selectors: tuple[str, ...] = (
        '[data-testid="size-selector"]',
        ".size-selector",
        ".product-sizes",
    )
    # Selectors whose match counts show when a site's product markup changes.
    coverage_selectors: tuple[str, ...] = (
        'h1[data-testid="product-title"]',
        "h1.product-title",
        "h1",
        ".product-name",
        '[data-testid="product-price"]',
        ".product-price",
        ".price",
        '[data-testid="product-description"]',
        ".product-description",
        ".size-selector",
        'meta[property="og:image"]',
        'script[type="application/ld+json"]',
        "nav.Breadcrumbs",
    )
    # Selectors of category navigation on category pages.
    nav_selectors: tuple[str, ...] = (
        "nav a",
        "header a",
        '[role="navigation"] a',
        '[class*="category"] a',
        '[class*="menu"] a',
        '[data-testid*="category"]',
        "[data-category-id]",
        ".category",
        ".subcategory",
    )
    # Selectors of links to subcategories, in navigation or anywhere else on a page.
    subcategory_selectors: tuple[str, ...] = (
        'a[href*="categoryId"]',
        'a[href*="/mens-"]',
        'a[href*="/womens-"]',
        "[data-category-id]",
        ".category-link",
        "nav a",
        'a[class*="category"]',
        '[role="navigation"] a',
    )
    # Words on a page that mark a bot check.
    block_words: tuple[str, ...] = ("captcha", "verify", "robot", "blocked", "access denied")
    ingest_block_words: tuple[str, ...] = (
        "captcha", "verify you are human", "robot", "blocked", "access denied",
    )
    next_page_label: str = "Next page"
    # Fixed query parameters the capture tool sends with every catalog call, in order.
    api_params: tuple[tuple[str, str], ...] = (
        ("catalogId", "10001"), ("storeId", "20002"), ("langId", "-1"), ("brand", "acme"),
        ("store", "acme-eu"), ("currency", "EUR"), ("country", "NO"), ("urlRoot", "/shop/eu"),
        ("storePreview", "false"), ("aemContentAuthoring", "0"), ("operationName", "CATALOG_LISTING_QUERY"),
    )
    # Identifier of the stored catalog query (persisted-query hash).
    persisted_query_hash: str = "00000000000000000000000000000000000000000000000000000000c0ffee42"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def base_url(self) -> str:
        return self.origin + self.locale_prefix

    @property
    def catalog_prefix(self) -> str:
        return self.origin + self.catalog_path + "?"

    def with_compat(self, compat: bool = True) -> "SiteProfile":
        from dataclasses import replace

        return replace(self, compat=compat)


DEFAULT_PROFILE = SiteProfile()
