"""turbofleet: turbofan fleet telemetry and engine health on Spark.

Raw cycle files and JSON telemetry messages are parsed, labelled with
threshold rules, stored per reading (Silver), summarised and graded per engine
(Gold), and served as monitoring views and audits, all as DataFrame jobs.
"""
