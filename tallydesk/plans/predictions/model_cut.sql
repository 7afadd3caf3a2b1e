TIMESTAMPTZ '2023-10-23 00:00:00-04'
