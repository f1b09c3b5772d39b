-- uses: snapshots_by_run
select * exclude (run) from snapshots_by_run qualify run = max(run) over ()
