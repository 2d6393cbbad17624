SELECT * FROM feed_lines
