-- The constants of the layers' projection in Snyder's notation, lengths in feet.
WITH ellipsoid AS (SELECT 1 / 298.257222101::DOUBLE AS f, sqrt(2 * f - f * f) AS e),
parallels AS (
    SELECT e, [radians(34 + 2 / 60), radians(35 + 28 / 60), radians(33.5)] AS phi,
        [cos(p) / sqrt(1 - (e * sin(p)) ** 2) FOR p IN phi] AS m,
        [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ** (e / 2) FOR p IN phi] AS t
    FROM ellipsoid
)
SELECT e, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, 6378137 / (1200 / 3937) * m[1] / (n * t[1] ** n) AS a_f,
    6561666.666666666::DOUBLE AS apex_x, 1640416.666666667::DOUBLE + a_f * t[3] ** n AS apex_y
FROM parallels
