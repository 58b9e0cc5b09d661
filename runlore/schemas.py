"""Input table schemas. Non-nullable fields are required."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()
VECTOR = ArrayType(FloatType())


def _build_schema(required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


JOBS = _build_schema(
    required=("job_id", "job_name", "job_type"),
    job_id=LONG,
    job_name=TEXT,
    job_type=TEXT,
    description=TEXT,
    owner=TEXT,
    cluster_type=TEXT,
    schedule_cron=TEXT,
    tags=TEXT,
    created_at=TIME,
)

JOB_RUNS = _build_schema(
    required=("run_id", "job_id", "job_name", "status"),
    run_id=LONG,
    job_id=LONG,
    job_name=TEXT,
    status=TEXT,
    start_time=TIME,
    end_time=TIME,
    duration_seconds=LONG,
    tasks=TEXT,
    error_message=TEXT,
    triggered_by=TEXT,
    run_url=TEXT,
)

RUN_RECORDS = _build_schema(
    required=("record_id", "sent_at"),
    record_id=LONG,
    sent_at=TIME,
    run_id=LONG,
    job_id=LONG,
    status=TEXT,
    start_text=TEXT,
    duration_text=TEXT,
    task_names=ArrayType(TEXT),
    error_message=TEXT,
    triggered_by=TEXT,
)

QUARANTINE = StructType([*RUN_RECORDS, *_build_schema(reasons=ArrayType(TEXT))])

FILES = _build_schema(
    required=("file_name", "modified_at"),
    file_name=TEXT,
    content=TEXT,
    modified_at=TIME,
)

FILE_EDITS = _build_schema(
    required=("edit_id", "file_name", "edited_at"),
    edit_id=LONG,
    file_name=TEXT,
    content=TEXT,
    edited_at=TIME,
)

CHUNKS = _build_schema(
    required=("chunk_id",),
    chunk_id=TEXT,
    job_id=LONG,
    job_name=TEXT,
    chunk_index=INT,
    content=TEXT,
    source_file=TEXT,
    created_at=TIME,
)

_CHANGE_METADATA = _build_schema(
    required=("change_type", "commit_version", "commit_time"),
    change_type=TEXT,
    commit_version=LONG,
    commit_time=TIME,
)
CHUNK_FEED = StructType([*CHUNKS, *_CHANGE_METADATA])

INDEX = _build_schema(
    required=("chunk_id",),
    chunk_id=TEXT,
    job_id=LONG,
    job_name=TEXT,
    chunk_index=INT,
    content=TEXT,
    embedding=VECTOR,
)

REQUEST_LOG = _build_schema(
    required=("request_id",),
    request_id=LONG,
    request_time=TIME,
    execution_duration_ms=LONG,
    status_code=INT,
    model_version=INT,
    messages=ArrayType(_build_schema(role=TEXT, content=TEXT)),
    response=TEXT,
)

_SEARCH_FIELDS = {"query_text": TEXT, "num_results": INT, "query_embedding": VECTOR}

TABLE_SCHEMAS = {
    "jobs": JOBS,
    "job_runs": JOB_RUNS,
    "run_records": RUN_RECORDS,
    "kb_files": FILES,
    "kb_file_edits": FILE_EDITS,
    "kb_chunks": CHUNKS,
    "kb_index": INDEX,
    "chunk_feed": CHUNK_FEED,
    "request_log": REQUEST_LOG,
    "search_requests": _build_schema(
        required=("search_id",), search_id=LONG, **_SEARCH_FIELDS
    ),
    "probe_searches": _build_schema(
        required=("probe_id",), probe_id=LONG, **_SEARCH_FIELDS
    ),
    "sql_requests": _build_schema(required=("sql_id",), sql_id=LONG, sql_text=TEXT),
    "chat_requests": StructType([REQUEST_LOG["request_id"], REQUEST_LOG["messages"]]),
    "text_model": _build_schema(
        required=("piece", "vector"), piece=TEXT, vector=VECTOR
    ),
    "documents": _build_schema(required=("doc_id",), doc_id=LONG, text=TEXT),
    "conversations": _build_schema(
        required=("conv_id",), conv_id=LONG, turn=LONG, role=TEXT, text=TEXT
    ),
}


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a ``name type, ...`` DDL string for SQL statements and readers."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
