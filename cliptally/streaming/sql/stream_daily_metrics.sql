-- uses: metrics_by_run
select * exclude (run) from metrics_by_run qualify run = max(run) over ()
