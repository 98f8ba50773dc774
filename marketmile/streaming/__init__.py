"""Streaming jobs that incrementally update tables as export files arrive.

No job uses a watermark, because rows can arrive weeks late and must still be processed. Each job
stores its table and checkpoint in one ``work_dir``. When restarted with the same folder, it resumes
from the checkpoint without losing or duplicating rows.

Static tables are read as of job start. Each streamed row is joined to them once, on arrival.
"""
