"""URL expressions: identity, host and reference resolution.

Everything stays in the JVM. References in the shapes that most pages use (absolute,
scheme-relative, root-relative without dot segments, query-only, fragment-only and empty) only
take a few string steps. The others are resolved segment by segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import col_of, strip

_ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_DOT_SEGMENT = r"(^|/)\.\.?(/|$|\?|#)"
_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def identity(url: Column | str) -> Column:
    """URL identity: everything from the first ``#`` removed; nothing else changes."""
    return F.substring_index(col_of(url), "#", 1)


def host(url: Column | str) -> Column:
    """Lower-case authority without user info or port; null without ``://``."""
    u = col_of(url)
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    no_user = F.substring_index(authority, "@", -1)
    no_port = F.regexp_replace(no_user, r":[0-9]*$", "")
    return F.when(u.contains("://"), F.lower(no_port))


def _lower_origin(u: Column) -> Column:
    origin = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*:(?://[^/?#]*)?)", 1)
    return F.when(origin != "", F.concat(F.lower(origin), F.substr(u, F.length(origin) + 1))).otherwise(u)


def _merged(base: Column, origin: Column, rest: Column) -> Column:
    """``rest``, a path with or without a query, against ``base``; ``.`` and ``..`` are worked off."""
    query = F.regexp_extract(rest, r"\?.+$", 0)
    base_dir = F.regexp_extract(F.substr(F.substring_index(base, "?", 1), F.length(origin) + 1), r"^(?:.*/)?", 0)
    path = F.substring_index(rest, "?", 1)
    parts = F.split(F.when(path.startswith("/"), path).otherwise(F.concat(base_dir, path)), "/")
    # Empty segments only count at the end, and the end of a path that closes with dots is one.
    closed = F.element_at(parts, -1).isin("", ".", "..")
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(
        part.isin("", "."), done).otherwise(F.concat(done, F.array(part))))
    end = F.when(closed & (F.size(kept) > 0), F.lit("/")).otherwise(F.lit(""))
    return F.concat(origin, F.lit("/"), F.array_join(kept, "/"), end, query)


def with_resolved(df: DataFrame, base: str, href: str, into: str) -> DataFrame:
    """df + ``into``: ``href`` resolved against ``base`` (RFC 3986), fragment removed,
    scheme and host lower case. Leading and trailing whitespace of ``href`` is ignored;
    an empty href gives the base.

    Built in steps of named columns so that each regex runs once per row (Catalyst
    does not inline non-trivial expressions that are referenced more than once).
    """
    tmp = [f"__{into}_{k}" for k in ("b", "h", "origin", "scheme", "simple", "fast", "slow")]
    b, h, origin, scheme, simple, fast, slow = (F.col(c) for c in tmp)
    # Line ends and tabs within a reference are not part of it.
    step1 = df.withColumns({tmp[0]: identity(F.col(base)), tmp[1]: F.translate(strip(F.col(href)), "\t\r\n", "")})
    step2 = step1.withColumns({
        tmp[2]: F.regexp_extract(b, _ORIGIN, 1),
        tmp[3]: F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1),
        tmp[4]: ~h.rlike(_DOT_SEGMENT),
    })
    rules = [
        (h == "", b),
        (h.startswith("#"), b),
        (h.rlike(_ABSOLUTE) & simple & h.contains("://"), h),
        (h.startswith("//") & (scheme != "") & simple, F.concat(scheme, F.lit(":"), h)),
        (h.startswith("/") & ~h.startswith("//") & (origin != "") & simple, F.concat(origin, h)),
        (h.startswith("?") & (origin != ""), F.concat(F.substring_index(b, "?", 1), h)),
    ]
    chain = None
    for cond, value in rules:
        chain = F.when(cond, value) if chain is None else chain.when(cond, value)
    step3 = step2.withColumn(tmp[5], chain)
    # A reference with the base's own scheme but no host is relative; with another one it stands for itself.
    other = h.rlike(_ABSOLUTE) & (F.lower(F.substring_index(h, ":", 1)) != F.lower(scheme))
    rest = F.when(h.rlike(_ABSOLUTE), F.substr(h, F.length(scheme) + 2)).otherwise(h)
    whole = F.when(rest.startswith("//"), F.concat(scheme, F.lit(":"), rest))
    step4 = step3.withColumn(tmp[6], F.when(fast.isNull(), F.when(other | (origin == ""), h).otherwise(
        F.coalesce(whole, _merged(b, origin, identity(rest))))))
    step5 = step4.withColumn(into, identity(F.coalesce(fast, slow)))
    return step5.withColumn(into, _lower_origin(F.col(into))).drop(*tmp)


def with_page_base(pages: DataFrame, url: str, base_hrefs: str, into: str) -> DataFrame:
    """pages + ``into``: what links of the page resolve against, its first ``<base href>``
    (itself resolved against the page's URL), or the URL when there is none."""
    href = f"__{into}_href"
    found = pages.withColumn(href, F.coalesce(F.try_element_at(F.col(base_hrefs), F.lit(1)), F.lit("")))
    return with_resolved(found, url, href, into).drop(href)
