"""Flight rows from CSV files that were landed line by line.

Each file's fields are bound by the names in its own first line, so files may
order their columns differently and add others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runway.sources.landed import JOB_COLUMNS

# One field with the comma before it: quoted (a doubled quote stands for one) or plain.
FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def split_fields(line: Column) -> Column:
    """The fields of a CSV line as an array of text, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def flight_rows(lines: DataFrame) -> DataFrame:
    """The sixteen job fields of every data line, with ``src_file`` and ``src_line``.

    ``lines`` has (src_file, line_no, line); a line delivered again counts
    once. Empty fields are NULL, other text is kept as it is. A file whose
    header lacks a job field fails here.
    """
    once = lines.dropDuplicates(["src_file", "line_no"])
    names = F.transform(split_fields(F.col("line")), F.lower)
    headers = once.where("line_no = 1").select("src_file", names.alias("names"))
    wanted = F.array(*[F.lit(c.lower()) for c in JOB_COLUMNS])
    short = headers.select("src_file", F.array_except(wanted, "names").alias("missing")).where("size(missing) > 0")
    first_short = short.first()
    if first_short:
        raise ValueError(f"{first_short['src_file']} lacks the columns {', '.join(first_short['missing'])}")
    data = once.where("line_no > 1").select("src_file", "line_no", split_fields(F.col("line")).alias("fields"))
    bound = [F.nullif(F.get("fields", (F.array_position("names", c.lower()) - 1).cast("int")), F.lit("")).alias(c)
             for c in JOB_COLUMNS]
    return data.join(F.broadcast(headers), "src_file").select(*bound, "src_file", (F.col("line_no") - 1).alias("src_line"))
