"""End-to-end jobs. Each is a function of ``(spark, folder)``, where ``folder`` holds
the Parquet tables ``gender_log``, ``age_log`` and ``log_lines``, returning a
DataFrame; jobs that must write (quarantine tables, prediction files) write into a
new run folder under the session's checkpoint folder and return what they wrote."""
