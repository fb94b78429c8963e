"""Read records and parse fields from CSV files of any size.

Spark's CSV source reads a multiline file in a single task, skips some folders and lines, and rewrites carriage
returns. Instead, tasks read the raw text of complete records, `csv_text` splits it, and `from_csv` parses the
fields. File size affects only the number of tasks that read the file.
"""

from enum import Enum
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    element_at,
    explode,
    expr,
    from_csv,
    get,
    lag,
    lead,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
)

from reelstrata.functions import csv_text
from reelstrata.sources.listing import with_lines
from reelstrata.storage.scratch import materialize

_HEADER_BYTES = 2**14


class CsvDialect(Enum):
    """A provider's CSV format. The values are `from_csv` options."""

    # Quotes are doubled and fields may span lines. The second option defaults to NUL, which can occur in values.
    MULTI_LINE = {"escape": '"', "charToEscapeQuoteEscaping": "\uffff"}
    # Quotes are escaped with a backslash, and every line is a record.
    SINGLE_LINE = {"escape": "\\"}

    def records(self, text: Column) -> Column:
        """Split CSV text into an array of records."""
        return csv_text.records(text, span_lines=self is CsvDialect.MULTI_LINE)

    def fields(self, record: Column, columns: list[str]) -> Column:
        """Parse untrimmed fields by position into a struct. Missing or empty fields are null; extras are dropped."""
        return from_csv(
            record, ", ".join(f"`{name}` string" for name in columns), self.value
        )


def read_file_records(
    root: str, listing_df: DataFrame, dialect: CsvDialect, split_threshold_bytes: int
) -> DataFrame:
    """Return `path`, `recordNumber` (0 for the header) and raw `record` for the listed files (`path`, `sizeBytes`)."""
    size = col("sizeBytes")
    zero = lit(0).cast("bigint")
    splits_df = (
        listing_df.filter(size <= split_threshold_bytes)
        .select("path", zero, size, zero)
        .toDF("path", "begin", "end", "before")
    )
    if not (
        large_files_df := listing_df.filter(size > split_threshold_bytes)
    ).isEmpty():
        splits_df = splits_df.union(
            materialize(
                _compute_file_splits(
                    root, large_files_df, dialect, max(split_threshold_bytes, 1)
                )
            )
        )
    records = posexplode(dialect.records(col("lines").cast("string"))).alias(
        "index", "record"
    )
    records_df = with_lines(splits_df, root).select("path", "before", records)
    return records_df.select(
        "path", (col("before") + col("index")).alias("recordNumber"), "record"
    )


def _compute_file_splits(
    root: str, listing_df: DataFrame, dialect: CsvDialect, block_bytes: int
) -> DataFrame:
    """Return record-aligned splits: `path`, byte offsets `begin` and `end`, and the preceding record count `before`.

    A block may start inside or outside a quoted field, so it is parsed under both assumptions. The actual quote state
    is resolved from the preceding blocks, and only a small summary of each block is shuffled.
    """

    def scan_block(text: Column) -> Column:
        """Summarize a block. An appended sentinel line forms its own record only if the text ends outside quotes."""

        def summarize_records(records: Column) -> Column:
            ends_in_quotes = element_at(records, -1) != "."
            record_count = F.size(records) - (~ends_in_quotes).cast("int")
            return struct(
                ends_in_quotes.alias("open"),
                record_count.alias("records"),
                length(records[0]).alias("firstLength"),
            )

        return transform(
            array(dialect.records(concat(text, lit(".")))), summarize_records
        )[0]

    start_offsets = explode(sequence(lit(0), col("sizeBytes") - 1, lit(block_bytes)))
    blocks_df = listing_df.select(
        "path", "sizeBytes", start_offsets.alias("begin")
    ).withColumn("end", col("begin") + block_bytes)
    # ISO-8859-1 maps each byte to one character, so string lengths can be used as byte offsets.
    text = decode("lines", "ISO-8859-1")
    continuation_text = concat(
        lit('"' if dialect is CsvDialect.MULTI_LINE else ".\n"), text
    )
    scanned_df = (
        with_lines(blocks_df, root)
        .withColumns(
            {"outside": scan_block(text), "inside": scan_block(continuation_text)}
        )
        .drop("lines")
    )

    # If both parses end in the same quote state, the block resets the state. Otherwise it preserves or toggles it.
    file_window = Window.partitionBy("path").orderBy("end")
    segmented_df = scanned_df.withColumn(
        "since", count_if(col("outside.open") == col("inside.open")).over(file_window)
    )
    toggle_count = count_if("outside.open").over(
        Window.partitionBy("path", "since").orderBy("end")
    )
    quote_state_df = segmented_df.withColumn("open", toggle_count % 2 == 1).withColumn(
        "resumes", lag("open", 1, False).over(file_window)
    )
    aligned_df = quote_state_df.withColumns(
        {
            "begin": expr("begin + if(resumes, inside.firstLength - 1, 0)"),
            "records": expr("if(resumes, inside.records - 1, outside.records)"),
        }
    )
    end_offset = coalesce(lead("begin").over(file_window), "sizeBytes")
    record_offset = F.sum("records").over(file_window) - col("records")
    return aligned_df.filter("records > 0").select(
        "path", "begin", end_offset.alias("end"), record_offset.alias("before")
    )


def read_file_headers(
    root: str, listing_df: DataFrame, dialect: CsvDialect
) -> DataFrame:
    """Add each file's `header` to the listing (null if it has no records), reading only as much as needed."""
    header_dfs, prefix_bytes = [], _HEADER_BYTES
    while not header_dfs or not listing_df.isEmpty():
        prefixes_df = with_lines(
            listing_df.withColumns(
                {"begin": lit(0).cast("bigint"), "end": lit(prefix_bytes)}
            ),
            root,
        )
        records_df = prefixes_df.select(
            *listing_df.columns,
            dialect.records(col("lines").cast("string")).alias("records"),
        )
        is_complete = (F.size("records") > 1) | (col("sizeBytes") <= prefix_bytes)
        header = csv_text.names(get("records", 0))
        parsed_df = materialize(
            records_df.withColumns({"header": header, "isWhole": is_complete}).drop(
                "records"
            )
        )
        header_dfs.append(parsed_df.filter("isWhole").drop("isWhole"))
        listing_df = parsed_df.filter("not isWhole").drop("header", "isWhole")
        prefix_bytes = prefix_bytes * 16
    return reduce(DataFrame.union, header_dfs)
