SELECT start_row, marker FROM markers
