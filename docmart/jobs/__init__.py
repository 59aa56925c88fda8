"""Runnable jobs. Each takes a Spark session and the folder holding the input tables.

Input tables are Parquet datasets named <table>.parquet: the landing inboxes (session_docs,
event_docs, ticket_docs, recommendation_docs, review_docs, raw_docs) and the stored tables
(session_store, event_store, ticket_store, recommendation_store, review_store). Jobs that write
do so under a new run folder inside the session's shared checkpoint folder and return a
DataFrame over what they wrote; the input folder is only read.
"""
