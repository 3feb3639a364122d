-- A drained stream gives the raw table of a full load.
-- omits: id
-- uses: load_raw_snapshots
FROM load_raw_snapshots
