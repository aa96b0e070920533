"""User-agent classification as ordered regular-expression rules.

Browser family and operating system are the first matching rule of an
ordered list; device type follows a fixed decision tree:

* a null agent is ``Unknown`` for both browser and device;
* ``Tablet`` when the agent names an iPad or a tablet;
* else ``Mobile`` when the OS is iOS or Android, or the agent names a phone
  or mobile device;
* else ``Desktop`` (so an unrecognised agent is a desktop).

Rules are evaluated by the JVM (``rlike`` inside a ``CASE``), so the
classification runs inline in batch and streaming plans.  Agents no rule
recognises get the browser family ``Other``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser families: (family, Java regex), first match wins.
BROWSER_RULES = (
    ("Googlebot", r"Googlebot"),
    ("bingbot", r"bingbot"),
    ("YandexBot", r"YandexBot"),
    ("DuckDuckBot", r"DuckDuckBot"),
    ("Baiduspider", r"Baiduspider"),
    ("facebookexternalhit", r"facebookexternalhit"),
    ("Twitterbot", r"Twitterbot"),
    ("curl", r"\Acurl/"),
    ("Wget", r"\AWget/"),
    ("Python Requests", r"python-requests/"),
    ("HeadlessChrome", r"HeadlessChrome/"),
    ("Edge Mobile", r"EdgA/|EdgiOS/"),
    ("Edge", r"Edge?/\d"),
    ("Opera Mini", r"Opera Mini"),
    ("Opera", r"OPR/|Opera[/ ]"),
    ("Samsung Internet", r"SamsungBrowser/"),
    ("Yandex Browser", r"YaBrowser/"),
    ("UC Browser", r"UCBrowser/"),
    ("Firefox iOS", r"FxiOS/"),
    ("Firefox Mobile", r"Firefox/.*(?:Mobile|Tablet)|(?:Mobile|Tablet).*Firefox/"),
    ("Firefox", r"Firefox/"),
    ("Chrome Mobile iOS", r"CriOS/"),
    ("Chrome Mobile WebView", r"; wv\).*Chrome/"),
    ("Chrome Mobile", r"Chrome/[\d.]+ Mobile"),
    ("Chromium", r"Chromium/"),
    ("Chrome", r"Chrome/"),
    ("Mobile Safari", r"(?:iPhone|iPad|iPod).*(?:Version/[\d.]+ Mobile/|Mobile/.*Safari/)"),
    ("Mobile Safari UI/WKWebView", r"(?:iPhone|iPad|iPod).*AppleWebKit/"),
    ("Safari", r"Version/[\d.]+.*Safari/"),
    ("IE", r"MSIE |Trident/"),
    ("Android", r"Android.*Version/[\d.]+"),
)

# Operating systems: (family, Java regex), first match wins.
OS_RULES = (
    ("iOS", r"iPhone|iPad|iPod|CPU (?:iPhone )?OS "),
    ("Android", r"Android"),
    ("Windows Phone", r"Windows Phone"),
    ("Windows", r"Windows"),
    ("Chrome OS", r"CrOS"),
    ("Mac OS X", r"Mac OS X|Macintosh"),
    ("Linux", r"Linux|X11"),
)

# "Tablet PC" is a Windows component that desktop browsers name.
TABLET_PATTERN = r"iPad|(?i:tablet)(?! PC)"
HANDSET_PATTERN = r"(?i:phone|mobile)"


def _first_match(agent: Column, rules, default: str) -> Column:
    expr = None
    for family, pattern in rules:
        cond = agent.rlike(pattern)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(F.lit(default))


def browser_family(agent: Column) -> Column:
    return F.when(agent.isNull(), F.lit("Unknown")).otherwise(_first_match(agent, BROWSER_RULES, "Other"))


def os_family(agent: Column) -> Column:
    return F.when(agent.isNull(), F.lit("Unknown")).otherwise(_first_match(agent, OS_RULES, "Other"))


def device_type(agent: Column, os: Column | None = None) -> Column:
    """Device type from the agent text and its OS family (computed here unless given)."""
    if os is None:
        os = _first_match(agent, OS_RULES, "Other")
    return (F.when(agent.isNull(), F.lit("Unknown"))
            .when(agent.rlike(TABLET_PATTERN), F.lit("Tablet"))
            .when(os.isin("iOS", "Android") | agent.rlike(HANDSET_PATTERN), F.lit("Mobile"))
            .otherwise(F.lit("Desktop")))
