"""End-to-end jobs over a folder of landed tables.

Every function here takes a session and the folder holding the landed tables
(topic_records, landing_files, consumer_commits, topic_catalog, sink_files)
and returns a DataFrame. Jobs that write (topics, files, archives) write into
a new folder under the session's shared checkpoint folder and return what
they wrote, read back.
"""
