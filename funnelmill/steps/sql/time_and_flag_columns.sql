SELECT seq, COLUMNS('created|date|timestamp'), COLUMNS('^(converted_to_|is_)') FROM funnel_raw
