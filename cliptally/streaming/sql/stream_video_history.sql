-- uses: video_history
select * from video_history
