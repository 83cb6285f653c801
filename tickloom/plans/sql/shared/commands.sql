SELECT * FROM watch_commands WHERE symbol <> '' AND op IN ('ADD', 'REMOVE')
