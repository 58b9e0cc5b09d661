"""File naming convention that maps knowledge base pages to jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from runlore.functions.columns import ColumnOrName, as_column

PAGE_SUFFIX = ".md"
_JOB_ID_SUFFIX_PATTERN = r"__([0-9]+)\.md\z"


def is_page(file_name: ColumnOrName) -> Column:
    """Check whether a file is a knowledge base page: Markdown with no ``_`` or ``.`` prefix."""
    name = as_column(file_name)
    return name.endswith(PAGE_SUFFIX) & name.rlike(r"\A[^_.]")


def page_file_name(job_name: ColumnOrName, job_id: ColumnOrName) -> Column:
    """The file name of a job's page: ``Daily Load/EU`` and 7 give ``daily_load-eu__7.md``."""
    stem = F.translate(F.lower(job_name), " /", "_-")
    return F.concat(F.concat_ws("__", stem, job_id), F.lit(PAGE_SUFFIX))


def page_job_id(file_name: ColumnOrName) -> Column:
    """Extract the job ID suffix from a file name; null if it is missing or overflows a long."""
    return F.regexp_extract(file_name, _JOB_ID_SUFFIX_PATTERN, 1).try_cast("long")


def page_job_name(file_name: ColumnOrName) -> Column:
    """Strip the ID suffix and replace underscores with spaces. For display only, not a join key."""
    return F.translate(
        F.regexp_replace(file_name, _JOB_ID_SUFFIX_PATTERN, ""), "_", " "
    )
