"""Extract the main text of web pages by diffing each page against pages with similar URLs.

Pages with neighbouring paths on the same host usually share a template. Each page is paired with
its nearest neighbours (its partners), their lines are aligned by longest common subsequence, and
the shared lines are removed. This requires no site-specific knowledge of the markup.

A diff misses boilerplate that varies between pages, such as adverts and reader comments, and would
wrongly remove a paragraph quoted by two articles. The result is therefore checked against the
markup; see `select_main_lines`.

Only the pages' line hashes are sorted by URL. The rows are numbered globally and split into
fixed-size runs, so large hosts are spread across tasks and results are independent of partitioning.
The HTML itself is compressed and shuffled once, for the join with the diffs.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress, islice, pairwise, takewhile
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from poolpulse.functions.columns import aliased_columns
from poolpulse.llm import arrays
from poolpulse.llm.alignment import lcs_indices
from poolpulse.llm.page_layout import Element, Layout
from poolpulse.llm.tasks import iter_chunks, sanitize_text, with_text_columns
from poolpulse.operators.ordered import with_distributed_row_numbers
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable

RUN_PAGES = 1024

# Captures a URL's host and its path, including any query string.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
# Ids may be null or duplicated, so pages are keyed by host, path and HTML hash.
_PAGE_KEYS = ("host", "path", "digest")
_DIFF_SCHEMA = (
    "host string, path string, digest bigint, n_partners int, shared array<int>"
)


def extract_main_text(
    pages: DataFrame, n_partners: int = 2, reach: int = 100, run_pages: int = RUN_PAGES
) -> DataFrame:
    """Return the id, URL and main `text` for each row of `pages` (`page_id`, `url`, `html`).

    Character references are decoded, and whitespace within and between blocks is collapsed to
    single spaces. Of a page's `n_lines`, `n_shared` were removed because they also occur in a
    partner page, and `n_marked` based on markup alone. See `find_shared_lines` for the parameters.

    Null or empty HTML yields empty text. A page with no URL, or the only page on its host, is
    extracted using markup alone. Ids do not affect extraction, and duplicate rows each get the same
    result. Pages are parsed in full, and each needs up to 50 times its size in memory. Other
    columns are ignored, and empty input produces empty output.
    """
    pages = pages.select(
        *("page_id", "url", sanitize_text("html").alias("text")),
        *aliased_columns(
            host=f"lower(regexp_extract(url, r'{_URL}', 1))",
            path=f"regexp_extract(url, r'{_URL}', 2)",
            digest="xxhash64(html)",
        ),
    )
    diffs = find_shared_lines(pages, n_partners, reach, run_pages)
    passthrough_schema = pages.select("page_id", "url").schema.toDDL()
    # Nearly every page has a diff, so that side of the join is too large to broadcast.
    compressed_pages = with_text_columns(pages, _compress_pages, "html binary")
    return (
        skew_join(compressed_pages, diffs.hint("merge"), _PAGE_KEYS, "left")
        .drop(*_PAGE_KEYS)
        .mapInArrow(
            _extract_text_batches,
            f"{passthrough_schema}, text string, n_lines int, n_shared int, n_marked int",
        )
    )


def find_shared_lines(
    pages: DataFrame, n_partners: int, reach: int, run_pages: int
) -> DataFrame:
    """Return the `shared` line indices of each page that has any, listed once per matching partner.

    A page's partners are the `n_partners` same-host pages with the longest common path prefix,
    within `reach` rows on either side in path order. Ties go to the closer page, then the earlier
    one. Candidates containing all of the page's content are skipped as duplicates. Candidates with
    a different template (neither the first nor the last line matches) are used only as a fallback.
    """
    if not (n_partners >= 1 and 1 <= reach <= run_pages):
        raise ValueError(
            "A page needs a partner, within a reach of 1 to the length of a run."
        )
    pages_with_host = pages.where("host != ''").select(*_PAGE_KEYS, "text")
    fingerprints = ScratchTable(
        with_text_columns(
            pages_with_host,
            _fingerprint_lines,
            "lines array<bigint>, is_content binary",
        ).distinct()
    )
    first_run, last_run = (
        f"(place + {offset}) DIV {run_pages}" for offset in (-reach, reach)
    )
    diffs = ScratchTable(
        with_distributed_row_numbers(fingerprints.rows, [], _PAGE_KEYS, "place")
        .select(
            "*", *aliased_columns(run=f"explode(sequence({first_run}, {last_run}))")
        )
        .select("*", *aliased_columns(is_own=f"run = place DIV {run_pages}"))
        .groupBy("run")
        .applyInArrow(lambda run: _diff_pages(run, n_partners, reach), _DIFF_SCHEMA)
    )
    fingerprints.discard()
    return diffs.rows


def select_main_lines(
    layout: Layout, shared_counts: Counter[int], n_partners: int
) -> list[int]:
    """Return the main content's line indices, given how many of `n_partners` share each line.

    Template lines (those shared by all partners) are removed, along with lines that the markup
    identifies as boilerplate. The remaining lines are used to locate the main content:

    * Use an `<article>` if there is one. Its body text is kept even when shared.
    * Otherwise, use the smallest element containing the title and the container with the most
      text. Extend it in both directions up to the first shared, boilerplate or link-only line.
    """
    lines = layout.lines
    content_lines = [i for i, line in enumerate(lines) if not line.element.is_furniture]
    candidate_lines = [
        i for i in content_lines if shared_counts[i] < max(n_partners, 1)
    ]
    title_lines = [i for i in candidate_lines if lines[i].element.tag == "h1"]
    text_lengths: Counter[Element] = Counter()
    for line in (lines[i] for i in candidate_lines if not lines[i].is_link):
        text_lengths[line.element.box] += len(line.text)

    if articles := _find_articles(layout, title_lines):
        text_containers = {*articles, *text_lengths}
        eligible_lines = {
            *candidate_lines,
            *(i for i in content_lines if lines[i].element.box in text_containers),
        }
        article_lines = [
            i
            for article in articles
            for i in range(article.start, article.stop)
            if i in eligible_lines
        ]
        headline = [i for i in title_lines if i < articles[0].start][-1:]
        return (
            headline + article_lines
            if set(title_lines).isdisjoint(article_lines)
            else article_lines
        )
    if not text_lengths:
        return []

    region = max(text_lengths, key=text_lengths.get)
    title_line = max((i for i in title_lines if i < region.stop), default=region.start)
    while title_line < region.start:
        region = region.parent
    unshared_lines = {
        i for i in candidate_lines if not shared_counts[i] and not lines[i].is_link
    }
    text_containers = text_lengths.keys() - {layout.elements[0]}
    eligible_lines = unshared_lines.union(
        i for i in candidate_lines if lines[i].element.box in text_containers
    )
    before = takewhile(unshared_lines.__contains__, reversed(range(region.start)))
    after = takewhile(unshared_lines.__contains__, range(region.stop, len(lines)))
    return sorted(
        [
            *before,
            *eligible_lines.intersection(range(region.start, region.stop)),
            *after,
        ]
    )


def _find_articles(layout: Layout, title_lines: list[int]) -> list[Element]:
    """Return `<article>` elements with a title, falling back to those not starting with a link."""
    articles = [
        element
        for element in layout.elements
        if element.tag == "article"
        and element.stop > element.start
        and not element.is_furniture
    ]
    wrappers = {
        article
        for article, next_article in pairwise(articles)
        if next_article.start < article.stop
    }
    articles = [article for article in articles if article not in wrappers]
    is_title = set(title_lines).__contains__
    titled_articles = [
        article
        for article in articles
        if any(map(is_title, range(article.start, article.stop)))
    ]
    return titled_articles or [
        article for article in articles if not layout.lines[article.start].is_link
    ]


def _fingerprint_lines(pages: pa.StringArray) -> tuple[list[list[int]], list[bytes]]:
    hashes, content_masks = [], []
    for html in arrays.to_python_values(pages):
        lines = Layout(html).lines
        hashes.append(
            [xxhash.xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
        )
        content_masks.append(
            bytes(not (line.element.is_furniture or line.is_link) for line in lines)
        )
    return hashes, content_masks


def _compress_pages(pages: pa.StringArray) -> list[list[bytes]]:
    return [
        [
            zlib.compress(html, 3)
            for html in arrays.to_python_values(pages.cast(pa.binary()))
        ]
    ]


def _diff_pages(run: pa.Table, n_partners: int, reach: int) -> pa.Table:
    run = run.sort_by("place")
    hosts, paths, is_content = (
        run[name].to_pylist() for name in ("host", "path", "is_content")
    )
    line_hashes = arrays.to_python_lists(run["lines"])
    first_hashes, last_hashes = (
        [hashes[end] if hashes else None for hashes in line_hashes] for end in (0, -1)
    )
    host_starts = {host: i for i, host in reversed(list(enumerate(hosts)))}
    host_stops = {host: i for i, host in enumerate(hosts, 1)}

    def find_partners(page: int) -> list[int]:
        def distance(other: int) -> tuple[int, int]:
            return -len(commonprefix([paths[page], paths[other]])), abs(other - page)

        def find_nearest(*sides: Iterable[int]) -> list[int]:
            candidates = heapq.merge(*sides, key=distance)
            return list(
                islice(
                    (
                        i
                        for i in candidates
                        if not content_hashes.issubset(line_hashes[i])
                    ),
                    n_partners,
                )
            )

        def filter_same_template(side: range) -> Iterator[int]:
            return (
                i
                for i in side
                if first_hashes[i] == first_hashes[page]
                or last_hashes[i] == last_hashes[page]
            )

        if not (content_hashes := set(compress(line_hashes[page], is_content[page]))):
            return []
        start = host_starts[hosts[page]]
        stop = host_stops[hosts[page]]
        sides = (
            range(max(page - reach, start), page)[::-1],
            range(page + 1, stop)[:reach],
        )
        return find_nearest(*map(filter_same_template, sides)) or find_nearest(*sides)

    partners_by_page = {
        page: find_partners(page)
        for page in compress(range(len(run)), run["is_own"].to_pylist())
    }
    shared_lines = [
        [
            i
            for partner in partners
            for i in lcs_indices(line_hashes[page], line_hashes[partner])
        ]
        for page, partners in partners_by_page.items()
    ]
    return (
        run.filter(run["is_own"])
        .select(_PAGE_KEYS)
        .append_column(
            "n_partners", pa.array(map(len, partners_by_page.values()), pa.int32())
        )
        .append_column("shared", pa.array(shared_lines, pa.list_(pa.int32())))
        .filter(pa.array(map(bool, shared_lines), pa.bool_()))
    )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_fields = dict.fromkeys(("n_lines", "n_shared", "n_marked"), pa.int32())
    for chunk in iter_chunks(batches, "html"):
        results = []
        diffs = zip(chunk["shared"].to_pylist(), chunk["n_partners"].to_pylist())
        for html, (shared_lines, n_partners) in zip(
            arrays.to_python_values(chunk["html"]), diffs
        ):
            layout, shared_counts = Layout(zlib.decompress(html).decode()), Counter(
                shared_lines
            )
            main_lines, n_lines = select_main_lines(
                layout, shared_counts, n_partners or 0
            ), len(layout.lines)
            n_shared = len(shared_counts.keys() - main_lines)
            text = " ".join(layout.lines[i].text for i in main_lines)
            results.append(
                (text, n_lines, n_shared, n_lines - len(main_lines) - n_shared)
            )
        extracted = chunk.select(["page_id", "url"])
        for (name, dtype), values in zip(
            {"text": pa.string(), **count_fields}.items(), zip(*results)
        ):
            extracted = extracted.append_column(name, pa.array(values, dtype))
        yield extracted
