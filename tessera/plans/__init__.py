"""Named jobs over the project tables. Each job takes ``(spark, data_dir, **params)`` and
returns a DataFrame; jobs that must also write files put them under the session's
checkpoint folder (see :mod:`tessera.workspace`)."""
