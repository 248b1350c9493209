"""Explicit schemas for the input tables. Schema inference is never used."""

TABLE_SCHEMAS = {
    "dump_records": "record_id bigint, chunk string, xml string",
    "title_lines": "line_no bigint, title string",
    "title_responses": """
        response_id bigint, kind string, title string, fetched_at timestamp_ntz,
        status int, body string, error string""",
    "top_responses": """
        response_id bigint, project string, access string, dt date, fetched_at timestamp_ntz,
        status int, body string, error string""",
    "pageviews": """
        project string, access string, agent string, title string, dt date, views bigint,
        ts timestamp_ntz, received_at timestamp_ntz""",
    "revisions": """
        revid bigint, parentid bigint, page_id bigint, title string, ts timestamp_ntz,
        contributor struct<username: string, id: bigint>, comment string, sha1 string,
        text_bytes bigint, received_at timestamp_ntz""",
    "topic_labels": "label string, pos int, vector array<float>",
    "token_vectors": "token string, vector array<float>",
    "topic_reviews": "review_id bigint, title string, label string, reviewed_at timestamp_ntz",
}

# A page and all its revisions, as stored in full-history dumps.
PAGE_HISTORY_SCHEMA = """
    id bigint, ns bigint, title string,
    revision array<struct<
        id: bigint, parentid: bigint, timestamp: string,
        contributor: struct<username: string, id: bigint, ip: string>,
        comment: string, sha1: string, text: string>>"""
