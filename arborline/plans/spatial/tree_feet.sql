-- Each located inventory record's position in state-plane feet.
SELECT id, layer, radians(latitude) AS phi, n * radians(longitude + 118) AS theta,
    a_f * (tan(pi() / 4 - phi / 2) / ((1 - e * sin(phi)) / (1 + e * sin(phi))) ** (e / 2)) ** n AS rho,
    apex_x + rho * sin(theta) AS x, apex_y - rho * cos(theta) AS y
FROM state_plane, (SELECT * FROM positions WHERE origin = 'inventory' AND <<located>>)
