SELECT load_ts, dimension, code, change_type, name FROM member_feed
