SELECT ts, labels['container'] AS container, labels['level'] AS level, line
FROM log_lines
WHERE labels['job'] = 'docker'
