SELECT msd_track_id, msd_artist_name, msd_title, mxm_track_id, mxm_artist_name, mxm_title, load_ts
FROM src_songs
