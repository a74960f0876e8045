"""Streaming jobs for cleaning, estimation and scoring of the wave that is still being collected.

Each `start_*` function takes a streaming DataFrame and a directory, stores its checkpoint in that directory,
and resumes from the checkpoint on restart. By default it processes all available data and stops; setting the
trigger interval `every` (such as "1 minute") keeps it running. No query uses a watermark, because records that
arrive months late must still be counted. The state store holds one row per geographic state, month or file name.
"""
