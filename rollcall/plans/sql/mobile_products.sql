-- The product that each pair of app and operating system counts towards.
SELECT app_name, os, replace(label, '*', os) AS product
FROM (VALUES ('Heron', 'Heron *'), ('Lumen', 'Lumen *'), ('Wren', 'Heron Lite'),
        ('HeronTV', 'HeronTV'), ('HeronHub', 'HeronHub')) apps(app_name, label),
    unnest(['Android', 'iOS']) systems(os)
