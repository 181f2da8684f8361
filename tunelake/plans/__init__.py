"""Jobs that span multiple tables: the scheduled medallion pipeline and fact table maintenance."""
